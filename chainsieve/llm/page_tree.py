"""Detect boilerplate subtrees in a page using site-level entropy and the page's markup.

Entropy needs many pages and cannot detect rotating adverts or user comments, which vary as much as articles do.
Markup therefore provides a prior that downweights subtrees marked as navigation or similar, and everything
outside the article container.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from chainsieve.llm.html_outline import Role

# For a node with l styles, its children contribute to its importance with weight ATTENUATION ** l.
ATTENUATION = 0.9

# Smoothing term that keeps ratios and rankings meaningful when all importances are zero, e.g. for duplicate articles.
_MIN_IMPORTANCE = 0.01

# Score multiplier for each signal that a text is the article, and the maximum length of a byline.
_PREFERENCE = 10
_MAX_BYLINE_CHARS = 80


class StyledNode(NamedTuple):
    """A page node annotated with statistics from the site style tree."""

    parent: int
    role: int
    elements: int
    chars: int
    link_chars: int
    most_elements: int
    styles: int
    presentation: float
    content: float

    @property
    def unlinked(self) -> float:
        """Fraction of the node's text outside links. Always 1 for titles, which may legitimately be links."""
        return (
            1.0 if self.role == Role.TITLE else 1 - self.link_chars / max(self.chars, 1)
        )


@dataclass(frozen=True)
class PruningSettings:
    """Settings for boilerplate removal.

    A subtree is pruned if its importance (0 to 1) is below ``threshold``. Importance is multiplied by
    ``markup_prior`` where markup suggests boilerplate; set it to 1 to use only entropy and link density. A block
    repeated across ``template_pages`` pages has maximum entropy, even on a much larger site.
    """

    threshold: float = 0.3
    markup_prior: float = 0.1
    template_pages: int = 20


class PageTree:
    """A page mapped onto its site style tree. Parents come before their children, and node 0 is the root."""

    def __init__(self, nodes: Sequence[StyledNode]):
        self._nodes = nodes
        self._chars = [node.chars for node in nodes]
        has_title_or_main = [node.role in (Role.TITLE, Role.MAIN) for node in nodes]
        for idx in range(len(nodes) - 1, 0, -1):
            self._chars[nodes[idx].parent] += self._chars[idx]
            has_title_or_main[nodes[idx].parent] |= has_title_or_main[idx]
        self._landmarks = [0] * len(nodes)
        self._is_chrome = [False] * len(nodes)
        for idx, node in enumerate(nodes):
            landmark = self._landmarks[node.parent]
            starts_landmark = (
                node.role in (Role.ARTICLE, Role.MAIN)
                and nodes[landmark].role != Role.ARTICLE
            )
            self._landmarks[idx] = idx if starts_landmark else landmark
            wraps_page = (
                has_title_or_main[idx] and 2 * self._chars[idx] >= self._chars[0]
            )
            self._is_chrome[idx] = (
                self._is_chrome[node.parent]
                or node.role == Role.CHROME
                or (node.role == Role.HEADER and not landmark)
                or (node.role == Role.SUSPECT and not wraps_page)
            )
        self._title = self._find_title()
        self._core = self._find_core()

    def _lineage(self, idx: int) -> Iterator[int]:
        while idx:
            yield idx
            idx = self._nodes[idx].parent
        yield 0

    def _branches(self, roots: Iterable[int]) -> set[int]:
        """Return the given nodes and all their descendants."""
        members = set(roots)
        for idx, node in enumerate(self._nodes):
            if node.parent in members:
                members.add(idx)
        return members

    def _find_title(self) -> int | None:
        """Return the top-level heading that varies most across pages, to avoid selecting the site name."""
        nodes = self._nodes
        titles = [
            i
            for i, node in enumerate(nodes)
            if node.role == Role.TITLE and node.chars and not self._is_chrome[i]
        ]
        return max(
            titles,
            key=lambda i: (nodes[i].content, nodes[i].chars - nodes[i].link_chars),
            default=None,
        )

    def _find_core(self) -> int:
        """Return the main content node, which holds most of the article.

        Nodes are ranked by important text per container, since comments and teasers are spread over many small
        containers. Text inside an article landmark or in the title's container is strongly preferred.
        """
        nodes, title = self._nodes, self._title or 0
        title_container = next(
            (
                i
                for i in self._lineage(title)
                if self._chars[i] > 2 * self._chars[title] + _MAX_BYLINE_CHARS
            ),
            0,
        )
        title_container_nodes = self._branches([title_container])

        def score_node(idx: int) -> tuple:
            node = nodes[idx]
            text_score = (
                node.chars
                / nodes[node.parent].elements
                * (node.content + _MIN_IMPORTANCE)
                * (node.unlinked + _MIN_IMPORTANCE)
            )
            article_signals = 2 * bool(self._landmarks[idx]) + (
                idx in title_container_nodes
            )
            return not self._is_chrome[idx], text_score * _PREFERENCE**article_signals

        return max(range(len(nodes)), key=score_node)

    def _article(self, body: int) -> set[int]:
        """Return the nodes that may belong to the article according to the markup.

        Uses the title and the container marked as the article. Falls back to the smallest container with both title
        and body, excluding lists of repeated elements after the body, such as comments and teasers.
        """
        nodes = self._nodes
        container = self._landmarks[body]
        titles = [] if self._title is None else [self._title]
        body_path = set(self._lineage(body))
        list_nodes = set()
        if nodes[container].role != Role.ARTICLE:
            container = max(
                [
                    container,
                    *(
                        i
                        for title in titles
                        for i in self._lineage(title)
                        if i in body_path
                    ),
                ]
            )
            body_subtree = self._branches(
                [next(i for i in self._lineage(body) if nodes[i].elements == 1)]
            )
            for idx in range(len(nodes) - 1, body, -1):
                is_record = (
                    nodes[idx].most_elements > 1 and nodes[idx].role != Role.PROSE
                )
                if idx not in body_subtree and (is_record or idx in list_nodes):
                    list_nodes |= {idx, nodes[idx].parent} - body_path
        candidates = self._branches([container, *titles]) - self._branches(list_nodes)
        return {idx for idx in candidates if not self._is_chrome[idx]}

    def _composite(self, node_scores: Sequence[float], sizes: list[int]) -> list[float]:
        """Score each subtree by blending its presentation importance with the weighted mean of text and children."""
        totals = [size * importance for size, importance in zip(sizes, node_scores)]
        composite = [1.0] * len(node_scores)
        for idx in range(len(node_scores) - 1, 0, -1):
            node, size = self._nodes[idx], sizes[idx]
            child_weight = ATTENUATION**node.styles if node.styles > 1 else 1.0
            composite[idx] = (
                1 - child_weight
            ) * node.presentation + child_weight * totals[idx] / max(size, 1)
            totals[node.parent] += size * composite[idx]
            sizes[node.parent] += size
        return composite

    def noise(self, settings: PruningSettings) -> list[int]:
        """Return the indices of text nodes that score below the threshold or belong to a pruned subtree.

        Content importance is normalised against the main content node. Plain paragraphs, lists and headings next
        to that node count as article content even if they are repeated in other articles.
        """
        nodes = self._nodes
        body = next(
            i
            for i in self._lineage(self._core)
            if nodes[i].role not in (Role.PROSE, Role.TITLE)
        )
        article_nodes = self._article(body)
        protected_paths = {*self._lineage(self._core), *self._lineage(self._title or 0)}
        body_nodes, node_scores, sizes = {body}, [], []
        for idx, node in enumerate(nodes):
            if node.parent in body_nodes and node.role in (Role.PROSE, Role.TITLE):
                body_nodes.add(idx)
            is_prose = idx in body_nodes and idx != body
            content_score = (
                1.0
                if is_prose
                else min(
                    1.0,
                    (node.content + _MIN_IMPORTANCE)
                    / (nodes[self._core].content + _MIN_IMPORTANCE),
                )
            )
            prior = 1.0 if idx in article_nodes else settings.markup_prior
            node_scores.append(prior * content_score * node.unlinked)
            # Give zero weight to nodes excluded by markup (e.g. adverts) so they don't lower their section's score.
            sizes.append(node.chars if prior >= settings.threshold else 0)
        pruned = set()
        for idx, (node, importance) in enumerate(
            zip(nodes, self._composite(node_scores, sizes))
        ):
            is_protected = idx in protected_paths or idx in body_nodes
            if node.parent in pruned or (
                importance < settings.threshold and not is_protected
            ):
                pruned.add(idx)
        return [
            i
            for i, node in enumerate(nodes)
            if node.chars and (i in pruned or node_scores[i] < settings.threshold)
        ]
