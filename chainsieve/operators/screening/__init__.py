"""Operators for screening requests and events against watchlists, and for analyzing the watchlists themselves."""
