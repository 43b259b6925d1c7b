"""Brute-force reference implementations of the corpus operators."""

from collections import defaultdict
from itertools import combinations

from tests.brute_force import components


def shingles(text: str | None, width: int) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def jaccard(a: set, b: set) -> float:
    return len(a & b) / len(a | b)


def near_duplicate_classes(rows: list[tuple], width: int) -> list[tuple]:
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text, *_ in rows}
    candidate_pairs = (
        (a, b)
        for a, b in combinations(shingle_sets, 2)
        if not shingle_sets[a].isdisjoint(shingle_sets[b])
    )
    roots = components(
        [
            (a, b)
            for a, b in candidate_pairs
            if 5 * len(shingle_sets[a] & shingle_sets[b])
            >= 4 * len(shingle_sets[a] | shingle_sets[b])
        ]
    )
    return sorted(
        (
            doc_id,
            len(shingle_sets[doc_id]),
            roots.get(doc_id, doc_id),
            doc_id not in roots,
        )
        for doc_id in shingle_sets
    )


def deduplicate_lines(rows: list[tuple], corpus_rows: list[tuple]) -> list[tuple]:
    """Deduplicate lines by their document frequency in ``corpus_rows``; return (doc_id, text, n_lines, n_dropped) per row."""

    def normalize_line(line: str) -> str:
        return line.encode().strip().lower().decode()

    doc_ids_by_line = defaultdict(set)
    for doc_id, text, *_ in corpus_rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize_line(line)].add(doc_id)
    canonical_doc_ids = {
        line: max(ids)
        for line, ids in doc_ids_by_line.items()
        if len(line) >= 20 and len(ids) >= 3
    }
    results = []
    for doc_id, text, *_ in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if canonical_doc_ids.get(normalize_line(line), doc_id) == doc_id
        ]
        results.append(
            (
                doc_id,
                text and "\n".join(retained_lines),
                len(lines),
                len(lines) - len(retained_lines),
            )
        )
    return sorted(results)


def merge_pairs(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    tokens = [bytes([byte]) for byte in piece]
    while pairs := [
        (ranks[a + b], index)
        for index, (a, b) in enumerate(zip(tokens, tokens[1:]))
        if a + b in ranks
    ]:
        _, index = min(pairs)
        tokens[index : index + 2] = [tokens[index] + tokens[index + 1]]
    return [ranks[token] for token in tokens]


def top_k(queries: list[tuple], candidates: list[tuple], k: int) -> list[tuple]:
    results = []
    for query_id, query in queries:
        other_vectors = (
            (vec_id, weights) for vec_id, weights in candidates if vec_id != query_id
        )
        scored = sorted(
            (-sum(query[t] * weights.get(t, 0) for t in query), vec_id)
            for vec_id, weights in other_vectors
        )
        results += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(scored[:k], 1)
        ]
    return sorted(results)


def trie_nodes(conversations: dict[int, list[tuple]]) -> list[tuple]:
    """Build a trie of (role, text) turns and return each node's column values and the conversation IDs ending there."""
    ids_by_prefix = defaultdict(list)
    children = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    for path in filter(None, ids_by_prefix):
        children[path[:-1]].append(path)
    leaf_counts, saved_chars, nodes = {}, {}, []
    for path in sorted(ids_by_prefix, key=len, reverse=True):
        ids, child_paths = ids_by_prefix[path], children[path]
        leaf_counts[path] = sum(leaf_counts[child] for child in child_paths) or 1
        saved_chars[path] = sum(saved_chars[child] for child in child_paths) + (
            len(ids) - 1
        ) * len(path[-1][1] if path else "")
        parent_id = ids_by_prefix[path[:-1]][0] if path else None
        terminal_ids = [
            conv_id for conv_id in ids if len(conversations[conv_id]) == len(path)
        ]
        nodes.append(
            (
                ids[0],
                len(path),
                parent_id,
                len(ids),
                len(child_paths),
                leaf_counts[path],
                saved_chars[path],
                terminal_ids,
            )
        )
    return sorted(nodes)
