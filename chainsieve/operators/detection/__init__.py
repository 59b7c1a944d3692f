"""Models over address feature vectors, fitted separately per chain or other grouping key."""
