"""Extract the main content of a web page using tag-path ratios (Wu et al., 2013).

Blocks of the same type share a path from the root, so scoring is per path rather than per block.
This keeps a one-word paragraph together with its longer siblings.

1. Aggregate: per path, compute the ratios of non-link text and of punctuation to its blocks.
2. Smooth: add Gaussian-weighted contributions from nearby paths in the tree, so an article's
   headings, lists and tables are retained along with its paragraphs.
3. Combine: take the geometric mean of the two smoothed ratios.
4. Threshold: keep paths that reach a given fraction of the page's top score.

Paths that are mostly links, or are marked up as boilerplate (menus, forms, ads, etc.), are
excluded. Article or main markup is only a weak prior, since teasers and comments use it too: it
breaks ties between texts of similar density, but much denser text outside it still ranks higher.
Paths far from the title are also down-weighted. When signals conflict, such as when the marked-up
region contains the title but another text is much denser, both are kept.
"""

import math
import re
from collections import defaultdict

from tagloom.llm.kernels.markup import (
    BOILERPLATE_ROLES,
    BOILERPLATE_TAGS,
    BOILERPLATE_WORDS,
    HEADINGS,
    MAIN_CONTENT_WORDS,
    TEXT_BLOCKS,
    Block,
    Path,
    parse_blocks,
)

# Gaussian weights, indexed by the number of containers exited to get from one path to another.
_SMOOTHING_WEIGHTS = [
    math.exp(-(levels**2) / (2 * 0.5**2)) for levels in range(3)
] + [0.0]
# Applied once per drop in region rank: article -> main -> rest of the page.
_OUTSIDE_WEIGHT = 0.6
_DOMINANCE_FACTOR = 4
_AWAY_FROM_TITLE_WEIGHT = 0.2
_MIN_SHARE_UNDER_TITLE = 0.15
_MAX_LINK_SHARE = 0.6
_ELSEWHERE, _IN_MAIN, _IN_ARTICLE = range(3)
_PUNCTUATION = re.compile("[.,;:!?…。，、；：！？،؛؟।]")


def _is_main(path: Path) -> bool:
    return "main" in (path.tag, path.role)


def _classify_regions(paths: list[Path]) -> dict[Path, int]:
    regions = {None: _ELSEWHERE}
    for path in paths:
        region = (
            _IN_MAIN
            if _is_main(path) or path.words & MAIN_CONTENT_WORDS
            else _ELSEWHERE
        )
        region = _IN_ARTICLE if "article" in (path.tag, path.role) else region
        regions[path] = max(region, regions[path.parent])
    return regions


def _find_wrappers(paths: list[Path], regions: dict[Path, int]) -> set[Path]:
    """Return the first main element, the first content title, and their ancestors."""
    paragraph_parents = {path.parent for path in paths if path.tag == "p"}
    content_parents = {
        path for path in paragraph_parents if path.words & MAIN_CONTENT_WORDS
    }
    titles = (
        path
        for path in paths
        if path.tag == "h1"
        and (regions[path] == _IN_ARTICLE or path.parent in content_parents)
    )
    wrappers = set()
    for path in (next(filter(_is_main, paths), None), next(titles, None)):
        while path:
            wrappers.add(path)
            path = path.parent
    return wrappers


def _find_boilerplate(paths: list[Path], regions: dict[Path, int]) -> set[Path]:
    """Return the paths whose markup identifies them as boilerplate.

    Form tags and boilerplate class names are ignored on elements that wrap the article. Headings
    in an article's own header are retained. Nested articles are treated as comments.
    """
    wrappers = _find_wrappers(paths, regions)
    boilerplate = set()
    headers = set()
    for path in paths:
        is_explicit = path.tag in BOILERPLATE_TAGS or path.role in BOILERPLATE_ROLES
        has_hint = path.tag == "form" or path.words & BOILERPLATE_WORDS
        is_nested = path.tag == "article" and regions[path.parent] == _IN_ARTICLE
        if (
            path.parent in boilerplate
            or is_explicit
            or ((has_hint or is_nested) and path not in wrappers)
        ):
            boilerplate.add(path)
        elif path.parent in headers or path.tag == "header":
            headers.add(path)
        elif "header" in path.words and (
            path not in wrappers or regions[path] == _IN_ARTICLE
        ):
            headers.add(path)
    return boilerplate | {
        path for path in headers if not (regions[path] and path.tag in HEADINGS)
    }


def _compute_path_ratios(
    blocks: list[Block], regions: dict[Path, int], boilerplate: set[Path]
) -> dict[Path, tuple[float, float]]:
    """Compute the text and punctuation ratios of each candidate path.

    Counts are normalized by the geometric mean of the path's block and box counts, so paragraphs
    in a single box score higher than the same number of comments in separate boxes.
    """
    blocks_by_path, ratios = defaultdict(list), {}
    for block in blocks:
        blocks_by_path[block.path].append(block)
    for path, group in blocks_by_path.items():
        text = "".join(b.text for b in group)
        n_link_chars = sum(b.n_link_chars for b in group)
        is_prose = regions[path] == _IN_ARTICLE and (
            path.tag == "p" or path.tag in HEADINGS
        )
        if path not in boilerplate and (
            is_prose or n_link_chars <= _MAX_LINK_SHARE * len(text)
        ):
            counts = len(text) - n_link_chars, len(_PUNCTUATION.findall(text))
            n_nodes = math.sqrt(len(group) * len({block.box for block in group}))
            ratios[path] = tuple((1 + count) / n_nodes for count in counts)
    return ratios


def _find_paths_under_title(
    paths: list[Path], ratios: dict[Path, tuple[float, float]]
) -> set[Path]:
    """Return the paths in the smallest non-root subtrees with both a title and enough body text."""
    max_ratios = defaultdict(float)
    for path in reversed(paths):
        if path in ratios and path.tag not in HEADINGS:
            max_ratios[path] = max(max_ratios[path], ratios[path][0])
        max_ratios[path.parent] = max(max_ratios[path.parent], max_ratios[path])
    subtree_roots = {}
    min_ratio = _MIN_SHARE_UNDER_TITLE * max_ratios[None]
    for path in paths:
        subtree_roots[path] = (
            path if max_ratios[path] >= min_ratio else subtree_roots[path.parent]
        )
    under_title = {subtree_roots[path] for path in ratios if path.tag == "h1"} - {
        paths[0]
    }
    for path in paths:
        if path.parent in under_title:
            under_title.add(path)
    return under_title


def _find_containers(paths: list[Path], regions: dict[Path, int]) -> dict[Path, Path]:
    """Map each path to its enclosing article, falling back to the nearest layout element."""
    containers = {None: paths[0], paths[0]: paths[0]}
    for path in paths[1:]:
        is_text = path.tag in TEXT_BLOCKS and not (path.tag == "td" and path.words)
        inherits_container = is_text or regions[path.parent] == _IN_ARTICLE
        containers[path] = containers[path.parent] if inherits_container else path
    return containers


def _smooth_scores(
    paths: list[Path], containers: dict[Path, Path], scores: dict[Path, float]
) -> dict[Path, float]:
    """Compute each path's distance-weighted score sum in one bottom-up and one top-down pass."""
    contributions = defaultdict(float)
    for path, score in scores.items():
        container = containers[path]
        for weight, next_weight in zip(_SMOOTHING_WEIGHTS, _SMOOTHING_WEIGHTS[1:]):
            contributions[container] += score * (weight - next_weight)
            container = containers[container.parent]
    smoothed = {None: 0.0}
    for path in paths:
        smoothed[path] = smoothed[path.parent] + contributions[path]
    return smoothed


def _compute_priors(
    paths: list[Path], regions: dict[Path, int], ratios: dict[Path, tuple[float, float]]
) -> dict[Path, float]:
    """Weight paths by region and title proximity, capping the total penalty at the title penalty."""
    density = {path: math.sqrt(math.prod(pair)) for path, pair in ratios.items()}
    top_region, top_region_density = max(
        (regions[path], density[path]) for path in ratios
    )
    under_title = _find_paths_under_title(paths, ratios)
    weights = {}
    for path in ratios:
        steps = (
            0
            if density[path] >= _DOMINANCE_FACTOR * top_region_density
            else top_region - regions[path]
        )
        weights[path] = _OUTSIDE_WEIGHT**steps * (
            1 if path in under_title else _AWAY_FROM_TITLE_WEIGHT
        )
    min_weight = _AWAY_FROM_TITLE_WEIGHT * max(weights.values())
    return {path: max(weight, min_weight) for path, weight in weights.items()}


def _select_content_paths(scores: dict[Path, float], threshold: float) -> set[Path]:
    """Select the paths scoring at least ``threshold`` times the top score, plus their title."""
    min_score = threshold * max(scores.values())
    content = {path for path, score in scores.items() if score >= min_score}
    # Use a lower cutoff for titles, which are often one container away from the body text.
    titles = [
        path
        for path in scores
        if path.tag == "h1" and scores[path] >= min_score * _SMOOTHING_WEIGHTS[1]
    ]
    return content | {max(titles, key=scores.get)} if titles else content


def main_text(html: str, threshold: float) -> str:
    """Extract blocks whose paths score at least ``threshold`` times the top score, one per line."""
    paths, blocks = parse_blocks(html)
    regions = _classify_regions(paths)
    ratios = _compute_path_ratios(blocks, regions, _find_boilerplate(paths, regions))
    if not ratios:
        return ""
    weights = _compute_priors(paths, regions, ratios)
    containers = _find_containers(paths, regions)
    text_scores, punctuation_scores = (
        _smooth_scores(
            paths,
            containers,
            {path: weights[path] * ratios[path][feature] for path in ratios},
        )
        for feature in range(2)
    )
    scores = {
        path: math.sqrt(text_scores[path] * punctuation_scores[path]) for path in ratios
    }
    content, top_region = _select_content_paths(scores, threshold), max(
        regions[path] for path in scores
    )
    if not any(path.tag == "h1" and regions[path] < top_region for path in content):
        top_region_scores = {
            path: score for path, score in scores.items() if regions[path] == top_region
        }
        if any(path.tag == "h1" for path in top_region_scores):
            content |= _select_content_paths(top_region_scores, threshold)
    return "\n".join(block.text for block in blocks if block.path in content)
