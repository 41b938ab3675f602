"""Simple tree matching: the largest order-preserving alignment of two trees from the root down."""

from __future__ import annotations

# Elements that divide a page into parts.
PARTS = frozenset({"page", "html", "body", "div", "section", "header", "main", "article"})
LISTS = frozenset({"ul", "ol"})

def _tree(outline: str) -> tuple[list[str], list[list[int]]]:
    """Labels and children of an outline with one "depth label" line per node, parents first."""
    labels, children, open_nodes = [], [], []
    for number, line in enumerate(outline.split("\n")):
        depth, label = line.split(" ", 1)
        del open_nodes[int(depth) :]
        labels.append(label)
        children.append([])
        if open_nodes:
            children[open_nodes[-1]].append(number)
        open_nodes.append(number)
    return labels, children


def _levels(children: list[list[int]]) -> list[list[int]]:
    levels = [[0]]
    while levels[-1]:
        levels.append([c for n in levels[-1] for c in children[n]])
    return levels


def align(page: str, template: str) -> list[int]:
    """For every node of ``page``, the node of ``template`` it matches, or -1.

    Nodes match if their labels are equal and their parents match; siblings keep their order.
    """
    (labels_a, below_a), (labels_b, below_b) = _tree(page), _tree(template)
    size: dict[tuple[int, int], int] = {}
    tables: dict[tuple[int, int], list[list[int]]] = {}
    for level_a, level_b in reversed(list(zip(_levels(below_a), _levels(below_b)))):
        for a in level_a:
            for b in level_b:
                if labels_a[a] == labels_b[b]:
                    best = [[0] * (len(below_b[b]) + 1)]
                    for x in below_a[a]:
                        row = [0]
                        for j, y in enumerate(below_b[b]):
                            row.append(max(row[j], best[-1][j + 1], best[-1][j] + size.get((x, y), 0)))
                        best.append(row)
                    tables[a, b] = best
                    size[a, b] = best[-1][-1] + 1
    matched = [-1] * len(labels_a)
    pending = [(0, 0)] if (0, 0) in size else []
    while pending:
        a, b = pending.pop()
        matched[a] = b
        best, i, j = tables[a, b], len(below_a[a]), len(below_b[b])
        while i and j:
            if best[i][j] == best[i - 1][j]:
                i -= 1
            elif best[i][j] == best[i][j - 1]:
                j -= 1
            else:
                i, j = i - 1, j - 1
                pending.append((below_a[a][i], below_b[b][j]))
    return matched


def page_parts(outline: str) -> list[int]:
    """For every outline node, the node that starts its part of the page.

    An article is one part with everything in it. Elsewhere the innermost div, section or the like
    is the part. A list that stands directly in the body is a part of its own, as menus are.
    """
    found: list[int] = []
    above: list[tuple[int, str, bool]] = []
    for number, line in enumerate(outline.split("\n")):
        depth, label = line.split(" ", 1)
        tag = label.split(".", 1)[0]
        del above[int(depth) :]
        part, parent, in_article = above[-1] if above else (number, "", False)
        if not in_article and (tag in PARTS or (tag in LISTS and parent in ("page", "html", "body"))):
            part = number
        found.append(part)
        above.append((part, tag, in_article or tag == "article"))
    return found
