"""Remove lines that a page's markup identifies as boilerplate, while preserving the main content."""

from __future__ import annotations

from collections.abc import Sequence

from staywatch.llm.html_lines import Line, BoilerplateLevel, Page


def _weight(line: Line) -> int:
    return 0 if line.only_links and line.tag != "h1" else len(line.text)


def _select_content_regions(
    page: Page, lines: Sequence[Line], headline: Line | None
) -> list[bool]:
    """Return a mask of regions to keep: the page root, and flagged elements that only wrap the main content.

    An element counts as a wrapper if it has more text than its surroundings, and content evidence at least as strong
    as its boilerplate level. From weakest to strongest, the evidence is: the most text, an article, the headline, the
    main element.
    """
    weights = [0] * len(page.regions)
    evidence = [BoilerplateLevel.NONE] * len(page.regions)
    for line in lines:
        weights[line.region] += _weight(line)
    root_weight = weights[0]
    article_regions = page.holders["article"]
    candidates = (
        region
        for region, (_, level) in enumerate(page.regions)
        if level <= BoilerplateLevel.VAGUE or region in article_regions
    )
    largest = max(candidates, key=weights.__getitem__)
    if 0 not in article_regions or any(
        line.in_article and line.region == largest for line in lines
    ):
        evidence[largest] = BoilerplateLevel.VAGUE
    for region in article_regions:
        evidence[region] = (
            BoilerplateLevel.NAMED
            if region == largest and not root_weight and not headline
            else BoilerplateLevel.LIKELY
        )
    if headline:
        evidence[headline.region] = BoilerplateLevel.NAMED
    for region in page.holders["main"]:
        evidence[region] = BoilerplateLevel.CERTAIN

    is_content = [True] * len(page.regions)
    for region in reversed(range(1, len(is_content))):
        parent, level = page.regions[region]
        is_dominant = (
            weights[region] > max(root_weight, weights[parent])
            or evidence[region] == BoilerplateLevel.CERTAIN
        )
        is_content[region] = is_dominant and evidence[region] >= level
        if is_content[region]:
            weights[parent] += weights[region]
            evidence[parent] = max(evidence[parent], evidence[region])
    for region, (parent, _) in enumerate(page.regions):
        is_content[region] &= is_content[parent]
    return is_content


def remove_boilerplate(page: Page, indices: Sequence[int]) -> list[int]:
    """Filter line ``indices`` to the page's main content.

    If article elements contain the headline or most of the text, keep only those articles and the headline. Otherwise
    drop them as teasers, provided a headline or prior template removal indicates that the text outside is content.
    """
    lines = page.lines
    headlines = (lines[i] for i in indices if lines[i].tag == "h1")
    headline = min(
        headlines,
        key=lambda line: (not line.in_article, page.regions[line.region][1]),
        default=None,
    )
    is_content = _select_content_regions(page, [lines[i] for i in indices], headline)
    content_indices = [i for i in indices if is_content[lines[i].region]]
    has_headline = headline is not None and is_content[headline.region]
    article_indices = [i for i in content_indices if lines[i].in_article]
    non_article_indices = [i for i in content_indices if not lines[i].in_article]
    article_margin = sum(_weight(lines[i]) for i in article_indices) - sum(
        _weight(lines[i]) for i in non_article_indices if lines[i] != headline
    )
    if article_indices and (
        article_margin >= 0 or has_headline and headline.in_article
    ):
        return [
            i for i in content_indices if lines[i].in_article or lines[i] is headline
        ]
    return (
        non_article_indices
        if has_headline or len(indices) < len(lines)
        else content_indices
    )
