"""Tests for the sharded prefix trie against a dict-based reference. All chat turns are synthetic."""

from collections import defaultdict
from random import Random

import pytest

from hearthline.llm import prefix_trie as module
from hearthline.llm.prefix_trie import (
    PrefixTrie,
    number_turns,
    build_prefix_trie,
    build_trie_from_turns,
    with_last_turns,
)
from tests.builders import frame
from tests.helpers import collect_tuples
from tests.llm import brute_force
from tests.llm.samples import LONG_TEXT, with_conflicting_columns

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def make_turns_df(spark, conversations: dict[int, list[tuple]]):
    rows = [
        (conv_id, 2 * n, *turn)
        for conv_id, turns in conversations.items()
        for n, turn in enumerate(turns)
    ]
    return frame(spark, TURNS_SCHEMA, Random(0).sample(rows, len(rows)))


def collect_trie_nodes(trie: PrefixTrie) -> list[tuple]:
    members_by_node = defaultdict(list)
    for conv_id, depth, members in collect_tuples(trie.ends):
        members_by_node[conv_id, depth] += members
    nodes = [
        (*node, members_by_node.pop(node[:2], []))
        for node in collect_tuples(trie.nodes)
    ]
    assert not members_by_node
    return nodes


@pytest.mark.parametrize("slab_turns, shard_rows", [(32, 1), (3, 7)])
def test_nodes_match_reference_trie_regardless_of_sharding(
    spark, slab_turns, shard_rows
):
    rng = Random(1)
    turns = [("user", "hi"), ("bot", "hi"), ("user", "héllo 🏡"), ("user", "")]
    conv_ids = rng.sample(range(-1000, 1000), 300)
    conversations = {
        n: rng.choices(turns, [12, 2, 2, 1], k=rng.randint(1, 10)) for n in conv_ids
    }
    trie = build_trie_from_turns(
        number_turns(make_turns_df(spark, conversations)), slab_turns, shard_rows
    )
    assert collect_trie_nodes(trie) == brute_force.trie_nodes(conversations)


@pytest.mark.usefixtures("many_partitions")
def test_shard_size_is_bounded_for_duplicate_and_very_long_conversations(
    spark, monkeypatch
):
    original_sorted_matrix = module._sorted_matrix

    def sorted_matrix_with_size_check(shard):
        rows, matrix = original_sorted_matrix(shard)
        assert matrix.shape[0] <= 101 and matrix.shape[1] <= 9
        return rows, matrix

    monkeypatch.setattr(module, "_sorted_matrix", sorted_matrix_with_size_check)
    long_conversation = [("bot", f"again {n % 3}") for n in range(1600)]
    conversations = {
        n: [("user", "hi"), ("bot", f"no. {n}" if n % 2 else "same")]
        for n in range(1600)
    }
    conversations |= {
        5000: long_conversation,
        5001: [*long_conversation[:700], ("user", "stop")],
        4999: long_conversation[:64],
    }
    trie = build_trie_from_turns(
        number_turns(make_turns_df(spark, conversations)), slab_turns=8, shard_rows=100
    )
    assert collect_trie_nodes(trie) == brute_force.trie_nodes(conversations)
    assert (
        max(len(members) for (members,) in collect_tuples(trie.ends, "members")) <= 100
    )


def test_handles_nulls_ties_duplicates_and_long_texts(spark):
    rows = [
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, None, None, None),
        (None, 0, "user", "nobody's"),
    ]
    rows += [(2, 5, "", ""), (2, 6, "user", "a"), (2, 6, "user", "a")]
    rows += [(3, 0, "a", "b:c"), (4, 0, "a:b", "c")]
    rows += [
        (-(2**63), 0, "user", LONG_TEXT),
        (2**63 - 1, 0, "user", LONG_TEXT),
        (5, 0, "user", LONG_TEXT + "!"),
    ]
    expected = {conv_id: [tuple(turn)] for conv_id, _, *turn in rows[7:]}
    expected |= {
        1: [("", ""), ("user", "a"), ("user", "b")],
        2: [("", ""), ("user", "a"), ("user", "a")],
    }
    conversations = with_conflicting_columns(frame(spark, TURNS_SCHEMA, rows))
    trie = build_prefix_trie(conversations)
    assert collect_trie_nodes(trie) == brute_force.trie_nodes(expected)
    shared_prefixes = with_last_turns(trie.nodes.where("n_convs > 1"), conversations)
    expected_last_turns = [
        (0, None, None),
        (1, "", ""),
        (1, "user", LONG_TEXT),
        (2, "user", "a"),
    ]
    assert (
        collect_tuples(shared_prefixes, "depth", "role", "text") == expected_last_turns
    )


def test_supports_precomputed_token_counts_and_empty_conversations(spark):
    turns_with_counts = make_turns_df(
        spark, {2: [("user", "hi")], 3: [("user", "hi")]}
    ).selectExpr("*", "40 AS cost")
    turns = number_turns(turns_with_counts, tokens="cost")
    empty_conversation = frame(spark, turns.schema, [(1, 0, b"", 0)])
    assert collect_trie_nodes(
        build_trie_from_turns(turns.union(empty_conversation))
    ) == [(1, 0, None, 3, 1, 1, 40, [1]), (2, 1, 1, 2, 0, 1, 40, [2, 3])]


def test_empty_input_has_no_root_node(spark):
    assert collect_trie_nodes(build_prefix_trie(frame(spark, TURNS_SCHEMA, []))) == []
