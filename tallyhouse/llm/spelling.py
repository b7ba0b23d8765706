"""Group rare spellings under a frequent word at edit distance 1.

Neighbours are found by traversing a trie of all words with each word. The trie is stored as an
edge table and traversed with one join per level, so neither the trie nor the search states have to
fit on one machine. Each state joins at most one edge per letter of the alphabet, which avoids
comparing all pairs of words.
"""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.scratch import write_and_reload
from tallyhouse.skew import skew_join

LATIN_LETTER = r"[A-Za-zÀ-ÿ]"

# There is one trie per reading direction and word length. A node is identified by its prefix.
_NODE_KEY = ["backward", "size", "node"]


def extract_word_occurrences(
    docs: DataFrame, min_length: int = 1, letter: str = LATIN_LETTER
) -> DataFrame:
    """Return ``doc_id`` and ``word`` for each maximal run of ``min_length`` or more letters.

    Only A to Z are lowercased. Each ``text`` is read in full; null or empty texts yield no words.
    Duplicate rows are not removed. Other columns are ignored.
    """
    pattern = F.lit(f"{letter}{{{max(min_length, 1)},}}")
    matches = F.explode(F.regexp_extract_all(F.col("text").cast("string"), pattern, 0))
    run = F.col("run")
    lowercased = F.translate(run, string.ascii_uppercase, string.ascii_lowercase)
    word = F.when(run.rlike("[A-Z]"), lowercased).otherwise(run)
    return docs.select("doc_id", matches.alias("run")).select(
        "doc_id", word.alias("word")
    )


def group_spellings(
    occurrences: DataFrame,
    min_length: int = 7,
    min_count: int = 2,
    min_ratio: float = 10,
) -> DataFrame:
    """Map each ``word`` with at least ``min_length`` code points and ``min_count`` rows to a root.

    ``n`` is the word's frequency and ``n_near`` is the number of words one insertion, deletion or
    substitution away. ``form`` is the most frequent of those neighbours, with ties broken by
    code-point order, provided its frequency ``form_n`` is at least ``min_ratio`` times ``n``;
    otherwise both are null. ``root`` is the end of the chain of forms and may be the word itself.

    Null and empty words are dropped and other columns are ignored. Empty input gives empty output.
    """
    if min_ratio <= 1:
        raise ValueError(
            "min_ratio must exceed 1, or two words could be each other's form"
        )
    word_counts = write_and_reload(
        occurrences.filter(F.length("word") >= max(min_length, 1))
        .groupBy("word")
        .agg(F.count("*").alias("n"))
        .filter(F.col("n") >= min_count)
    )
    neighbour_stats = (
        find_one_edit_pairs(word_counts)
        .selectExpr("stack(2, word, near, near, word) AS (word, near)")
        .join(word_counts.toDF("near", "near_n"), "near")
        .groupBy("word")
        .agg(
            F.count("*").alias("n_near"),
            F.max("near_n").alias("form_n"),
            F.min_by("near", F.struct(-F.col("near_n"), "near")).alias("form"),
        )
    )
    meets_min_ratio = F.col("form_n") >= min_ratio * F.col("n")
    words = write_and_reload(
        word_counts.join(neighbour_stats, "word", "left").withColumns(
            {
                "n_near": F.zeroifnull("n_near"),
                "form": F.when(meets_min_ratio, F.col("form")),
                "form_n": F.when(meets_min_ratio, F.col("form_n")),
            }
        )
    )
    return words.join(_resolve_roots(words), "word", "left").select(
        "word",
        "form",
        F.coalesce("root", "word").alias("root"),
        "n",
        "n_near",
        "form_n",
    )


def find_one_edit_pairs(words: DataFrame) -> DataFrame:
    """Return each pair of non-empty words at edit distance 1 once, as ``word`` and ``near``.

    The number of iterations depends on how often the trie branches along a word, not on its length.
    """
    frontier = _build_initial_states(words)
    leaf_states = []
    at_leaf = F.length("node") == F.col("size")
    while not leaf_states or not frontier.isEmpty():
        states = write_and_reload(_advance(frontier, _build_trie_edges(frontier)))
        leaf_states.append(states.filter(at_leaf))
        frontier = states.filter(~at_leaf)
    word = _reverse_if_backward(F.col("word"))
    leaf = _reverse_if_backward(F.col("node"))
    pair_columns = [
        F.least(word, leaf).alias("word"),
        F.greatest(word, leaf).alias("near"),
    ]
    return reduce(DataFrame.union, leaf_states).select(pair_columns).distinct()


def _reverse_if_backward(word: Column) -> Column:
    return F.when(F.col("backward"), F.reverse(word)).otherwise(word)


def _build_initial_states(words: DataFrame) -> DataFrame:
    """Start each word in the tries for its length (substitution) and length - 1 (deletion).

    An insertion is found as a deletion from the other word. A single edit leaves one half of a word
    intact, so the traversal starts at the midpoint, once in each direction. This skips the top
    levels of the trie, which have the highest fan-out.
    """
    length, size = F.length("word"), F.col("size")
    midpoint = F.floor((size + F.col("backward").cast("int")) / 2).cast("int")
    return (
        words.select("word", F.explode(F.lit([False, True])).alias("backward"))
        .withColumn("size", F.explode(F.array(length, length - 1)))
        .filter(size > 0)
        .withColumns(
            {
                "word": _reverse_if_backward(F.col("word")),
                "position": F.least(midpoint, size - 1),
            }
        )
        .withColumns({"node": F.left("word", "position"), "edits": F.lit(0)})
    )


def _remaining_suffix() -> Column:
    return F.substr("word", F.col("position") + 1)


def _build_trie_edges(frontier: DataFrame) -> DataFrame:
    """Build the frontier's outgoing edges from unedited words in the trie for their own length.

    Edges are path-compressed: a ``label`` extends to the next branching node, and is the longest
    common prefix of the smallest and largest suffix under the edge.
    """
    is_exact_path = (F.col("edits") == 0) & (F.length("word") == F.col("size"))
    first, last = F.col("first"), F.col("last")
    char_matches = F.zip_with(
        F.split(first, ""), F.split(last, ""), lambda a, b: a == b
    )
    common_prefix = F.left(first, F.array_position(char_matches, False).cast("int") - 1)
    return (
        frontier.filter(is_exact_path)
        .groupBy(*_NODE_KEY, F.left(_remaining_suffix(), F.lit(1)))
        .agg(
            F.min(_remaining_suffix()).alias("first"),
            F.max(_remaining_suffix()).alias("last"),
        )
        .select(
            *_NODE_KEY,
            F.when(first == last, first).otherwise(common_prefix).alias("label"),
        )
    )


def _advance(frontier: DataFrame, edges: DataFrame) -> DataFrame:
    """Advance each state one level, by matching an edge exactly or using its one allowed edit."""
    label = F.col("label")
    length_diff = F.length("word") - F.col("size")
    child = F.concat("node", label)
    # At a leaf, the label must consume the entire remaining suffix.
    is_leaf = F.length(child) == F.col("size")
    is_match = F.when(is_leaf, _remaining_suffix() == label).otherwise(
        _remaining_suffix().startswith(label)
    )
    # Substitutions are symmetric, so search only from the lexicographically smaller word.
    can_edit = (F.col("edits") == 0) & (
        (length_diff == 1) | (label > _remaining_suffix())
    )
    is_one_edit = (
        F.levenshtein(
            F.left(_remaining_suffix(), F.length(label) + length_diff), label, 1
        )
        == 1
    )
    return (
        skew_join(frontier, edges, _NODE_KEY)
        .filter(
            F.when(is_match, child != F.col("word")).otherwise(can_edit & is_one_edit)
        )
        .withColumns(
            {
                "node": child,
                "position": F.col("position")
                + F.length(label)
                + length_diff * (~is_match).cast("int"),
                "edits": F.when(is_match, F.col("edits")).otherwise(1),
            }
        )
        .drop("label")
    )


def _resolve_roots(words: DataFrame) -> DataFrame:
    """Find the ``root`` of each word that has a form, using pointer doubling."""
    roots = words.selectExpr("word", "form AS root", "true AS moved").dropna()
    while not roots.filter("moved").isEmpty():
        next_hops = roots.selectExpr("word AS root", "root AS onward")
        roots = write_and_reload(
            roots.join(next_hops, "root", "left").selectExpr(
                "word", "coalesce(onward, root) AS root", "onward IS NOT NULL AS moved"
            )
        )
    return roots.drop("moved")
