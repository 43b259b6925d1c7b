"""Brute-force reference implementations of the library's distributed computations."""

import re
from html.parser import HTMLParser
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd

WHITE_SPACE = "\t\n\v\f\r \x85\xa0     　" + "".join(map(chr, range(0x2000, 0x200B)))


class _ElementParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.all, self.open = [], []

    def handle_starttag(self, tag, attrs):
        if tag not in {"br", "hr", "img", "meta"}:
            self.all.append(
                {
                    "tag": tag,
                    "classes": (dict(attrs).get("class") or "").split(),
                    "text": "",
                }
            )
            self.open.append(self.all[-1])

    def handle_endtag(self, tag):
        if any(element["tag"] == tag for element in self.open):
            while self.open.pop()["tag"] != tag:
                pass

    def handle_data(self, data):
        for element in self.open:
            element["text"] += data


def parse_page(html: str | None) -> dict:
    parser = _ElementParser()
    parser.feed(html or "")
    parser.close()
    titles = (e["text"] for e in parser.all if e["tag"] == "title")
    descriptions = (
        e["text"]
        for e in parser.all
        if e["tag"] == "div" and e["classes"] == ["row-fluid", "printsmall"]
    )
    fields = [
        e["text"] for e in parser.all if e["tag"] == "li" and "row" in e["classes"]
    ]
    return {
        "title": next(titles, None),
        "description": next(descriptions, None),
        "fields": fields,
    }


def extract_valid_title(html: str | None) -> str | None:
    title = (
        (parse_page(html)["title"] or "")
        .replace(" - HomeSheet.example", "")
        .strip(WHITE_SPACE)
    )
    return title if len(title) > 10 and title != "about:blank" else None


def page_records(pages: list[dict]) -> list[dict]:
    rows, seen = [], set()
    for fetch in sorted(
        pages, key=lambda fetch: (fetch["fetched_at"], fetch["fetch_id"])
    ):
        file_name = f"listings_{fetch['fetched_at']:%Y%m%d}{fetch['run_no']}.csv"
        url = fetch["url"]
        title = extract_valid_title(fetch["html"])
        outcome = (
            "skipped" if (file_name, url) in seen else "scraped" if title else "failed"
        )
        seen.add((file_name, url))
        row = {
            "fetch_id": fetch["fetch_id"],
            "source_file": file_name,
            "url": url,
            "outcome": outcome,
        }
        row |= dict.fromkeys(["title", "description", "field_texts", "record_line"])
        if outcome == "scraped":
            parts = parse_page(fetch["html"])
            description = (
                "Missing description"
                if parts["description"] is None
                else parts["description"].strip(WHITE_SPACE)
            )
            fields = [
                re.sub(f"[{WHITE_SPACE}]+", " ", field).strip(" ")
                for field in parts["fields"]
            ]
            cells = [
                f"{fetch['fetched_at']:%Y-%m-%d %H:%M:%S.%f}",
                title,
                url,
                description,
                *fields,
                "",
            ]
            row |= {
                "title": title,
                "description": description,
                "field_texts": fields,
                "record_line": "\t".join(cells),
            }
        rows.append(row)
    return rows


def design_matrix(pdf: pd.DataFrame, terms: list[tuple]) -> np.ndarray:
    """Build a design matrix with one column per term and level. Rows with a null input are all NaN."""
    columns = []
    for value_col, group_cols in terms:
        values = (
            pdf[value_col].astype(float).to_numpy() if value_col else np.ones(len(pdf))
        )
        levels = (
            pdf.groupby(list(group_cols)).ngroup().to_numpy()
            if group_cols
            else np.zeros(len(pdf))
        )
        columns += [
            np.where(np.isnan(levels), np.nan, values * (levels == level))
            for level in np.unique(levels)
        ]
    design = np.column_stack(columns)
    design[np.isnan(design).any(axis=1)] = np.nan
    return design


def least_squares(
    design: np.ndarray, target: np.ndarray, train_mask: np.ndarray
) -> tuple[np.ndarray, int]:
    """Return least-squares predictions and the training matrix rank. Rows outside the training row space get NaN."""
    train_mask = np.asarray(train_mask) & ~np.isnan(design[:, 0])
    design = design / np.maximum(np.nanmax(np.abs(design), axis=0), 1e-300)
    pseudoinverse = np.linalg.pinv(design[train_mask], rcond=1e-10)
    is_estimable = (
        np.abs(design - design @ pseudoinverse @ design[train_mask]).max(axis=1) < 1e-8
    )
    predictions = design @ (pseudoinverse @ np.asarray(target)[train_mask])
    return np.where(is_estimable, predictions, np.nan), int(
        np.linalg.matrix_rank(design[train_mask], rtol=1e-10)
    )


def value_scores(pdf: pd.DataFrame, prediction_col: str) -> pd.DataFrame:
    excess = pdf[prediction_col] - pdf.price
    excess_ratio = excess / pdf.price.replace(0, np.nan)
    deviation = excess_ratio - excess_ratio.median()
    return pdf.assign(
        xsv=excess,
        xsv_pct=excess_ratio,
        xsv_z=deviation / (1.4826 * deviation.abs().median() or np.nan),
    )


def local_quadratic(offsets: np.ndarray, values: np.ndarray, radius: float) -> float:
    """Fit a tricube-weighted quadratic and evaluate it at the origin of ``offsets``."""
    distances = np.linalg.norm(offsets, axis=1)
    in_radius = distances < radius
    factors = [np.ones(in_radius.sum()), *(offsets[in_radius] / (radius or 1)).T]
    design = np.column_stack(
        [a * b for a, b in combinations_with_replacement(factors, 2)]
    )
    if len(np.unique(offsets[in_radius], axis=0)) < design.shape[1]:
        return np.nan
    sqrt_weights = (1 - (distances[in_radius] / radius) ** 3) ** 1.5
    coefficients, _, rank, _ = np.linalg.lstsq(
        design * sqrt_weights[:, None], values[in_radius] * sqrt_weights, rcond=1e-13
    )
    return coefficients[0] if rank == design.shape[1] else np.nan


def loess(offsets: np.ndarray, values: np.ndarray, n_neighbors: int) -> float:
    return local_quadratic(
        offsets,
        values,
        np.sort(np.linalg.norm(offsets, axis=1))[n_neighbors - 1] if n_neighbors else 0,
    )


def surface(points: np.ndarray, values: np.ndarray, targets: np.ndarray) -> np.ndarray:
    n_trim = -(-len(points) // 10)
    scale = np.sort(points, axis=0)[n_trim:-n_trim].std(axis=0, ddof=1)
    in_bounds = ((targets >= points.min(axis=0)) & (targets <= points.max(axis=0))).all(
        axis=1
    )
    predictions = [
        loess((points - target) / scale, values, len(points) // 10)
        for target in targets
    ]
    return np.where(in_bounds, predictions, np.nan)


def inverse_distance_mean(distances: np.ndarray, values: np.ndarray, k: int) -> float:
    if (distances == 0).any():
        return values[distances == 0].mean()
    kth_distance = np.sort(distances)[k - 1]
    is_closer = distances < kth_distance
    is_tied = distances == kth_distance
    return np.average(
        values,
        weights=(is_closer + is_tied * (k - is_closer.sum()) / is_tied.sum())
        / distances,
    )


def gower_distances(
    numeric_pdf: pd.DataFrame, categorical_pdf: pd.DataFrame
) -> np.ndarray:
    feature_distances = []
    for _, column in numeric_pdf.items():
        values = column.to_numpy(float)
        feature_distances.append(
            np.abs(values[:, None] - values) / (column.max() - column.min() or 1)
        )
    for _, column in categorical_pdf.items():
        codes = np.where(column.isna(), np.nan, pd.factorize(column)[0])
        feature_distances.append(np.sign(np.abs(codes[:, None] - codes)))
    return np.nanmean(feature_distances, axis=0)


def best_medoid_cost(distances: np.ndarray, k: int, n_restarts: int = 20) -> float:
    """Return the lowest k-medoids cost (total distance) found by exhaustive swaps with random restarts."""
    rng, best_cost = np.random.default_rng(0), np.inf
    for _ in range(n_restarts):
        medoids = rng.choice(len(distances), k, replace=False)
        for i in [*range(k)] * 6:
            costs = np.minimum(
                distances,
                distances[:, np.delete(medoids, i)].min(axis=1, keepdims=True),
            ).sum(axis=0)
            medoids[i] = costs.argmin()
        best_cost = min(best_cost, costs.min())
    return best_cost


def components(edges: list[tuple[int, int]]) -> dict[int, int]:
    component_by_node: dict[int, set] = {}
    for a, b in edges:
        merged = component_by_node.get(a, {a}) | component_by_node.get(b, {b})
        component_by_node.update(dict.fromkeys(merged, merged))
    return {
        node: min(component)
        for node, component in component_by_node.items()
        if node != min(component)
    }
