"""A positional inverted index of a corpus, with exact phrase and proximity search.

The index is a Parquet table of postings: ``term``, ``doc_id`` and ``position``. It is partitioned
by document, as in a search engine. Each task writes one posting list per term for the documents it
read, so the build needs no shuffle and frequent terms are distributed as evenly as the corpus.

A search intersects posting lists after shifting each by its term's offset in the phrase. It starts
with the two rarest terms of each phrase, which leaves few candidates. The posting lists of the more
frequent terms are then needed only for documents that still have a candidate.

Only Spark built-in functions are used.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boxspark.llm.corpus import ensure_unique_doc_ids, text_or_empty
from boxspark.operators.distribution import broadcast_if_small, prefilter
from boxspark.storage import Store, materialize, scratch_tables

# Any non-alphanumeric ASCII character.
_SEPARATOR = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def split_terms(text: Column) -> Column:
    """Tokenize text into runs of letters, digits and non-ASCII characters, lowercasing A-Z."""
    return F.transform(_split_words(text), _ascii_lower)


def build_postings(docs: DataFrame) -> DataFrame:
    """Build the postings for ``docs``, sorted for writing. Positions are 0-based."""
    words = F.posexplode(_split_words(text_or_empty())).alias("position", "word")
    return (
        ensure_unique_doc_ids(docs)
        .select("doc_id", words)
        .select(_ascii_lower(F.col("word")).alias("term"), "doc_id", "position")
        # Any term order keeps a posting list contiguous, and sorting by hash is fastest.
        .sortWithinPartitions(F.hash("term"))
    )


def find_phrases(postings: DataFrame, phrases: DataFrame, slop: int = 0) -> DataFrame:
    """Return ``phrase_id``, ``doc_id`` and the matched ``positions`` for every phrase occurrence.

    ``postings`` should be read from a stored table, since it is scanned several times. ``phrases``
    has a unique ``phrase_id`` and an array of ``terms``; a phrase with no terms matches nothing.

    With ``slop`` 0 the terms must be consecutive and in order. Otherwise a match is anchored on an
    occurrence of the phrase's rarest term (the first, on ties), and every other term must be within
    ``slop`` of its expected position.
    """
    if slop < 0:
        raise ValueError("slop must not be negative")
    with scratch_tables(postings.sparkSession) as store:
        plans = store(_plan_phrase_lookups(postings, phrases, store))
        candidates = store(_find_candidates(postings, plans, slop, store))
        return materialize(_verify_candidates(postings, plans, candidates, slop))


def _split_words(text: Column) -> Column:
    return F.array_remove(F.split(text, _SEPARATOR), "")


def _ascii_lower(word: Column) -> Column:
    is_ascii = F.octet_length(word) == F.length(word)
    translated = F.translate(word, _CAPITALS, _CAPITALS.lower())
    return F.when(is_ascii, F.lower(word)).otherwise(translated)


def _filter_postings(postings: DataFrame, terms: DataFrame) -> DataFrame:
    return postings.join(broadcast_if_small(terms.toDF("term")), "term", "left_semi")


def _plan_phrase_lookups(
    postings: DataFrame, phrases: DataFrame, store: Store
) -> DataFrame:
    """Return each phrase's ``steps`` (frequency, offset, term) by ascending corpus frequency."""
    terms = phrases.select("phrase_id", F.posexplode("terms").alias("offset", "term"))
    term_postings = _filter_postings(postings, store(terms.select("term").distinct()))
    step = F.struct(F.zeroifnull("count").alias("frequency"), "offset", "term")
    return (
        terms.join(store(term_postings.groupBy("term").count()), "term", "left")
        .groupBy("phrase_id")
        .agg(F.sort_array(F.collect_list(step)).alias("steps"))
        .filter("steps[0].frequency > 0")
    )


def _intersect(
    expected: DataFrame, postings: DataFrame, slop: int, output_cols: Sequence[str]
) -> DataFrame:
    """Join each row to its ``term``'s postings within ``slop`` of expected position ``place``."""
    nearby_positions = F.explode(
        F.sequence(F.col("place") - slop, F.col("place") + slop)
    )
    probes = expected.withColumn(
        "position", nearby_positions if slop else F.col("place")
    )
    return probes.join(postings, ["doc_id", "position", "term"]).select(*output_cols)


def _find_candidates(
    postings: DataFrame, plans: DataFrame, slop: int, store: Store
) -> DataFrame:
    """Find the ``start`` positions in each document where a phrase's two rarest terms match.

    Overlapping phrases usually share these terms, so each distinct pair is looked up only once.
    """
    rarest = F.col("steps")[0]
    second = F.coalesce(F.get("steps", 1), F.col("steps")[0])
    pair = F.struct(
        rarest.term.alias("rarest"),
        second.term.alias("second"),
        (second.offset - rarest.offset).alias("gap"),
    )
    phrase_pairs = plans.select(
        "phrase_id", rarest.offset.alias("offset"), pair.alias("pair")
    )
    pairs = store(phrase_pairs.groupBy("pair").agg(F.min("phrase_id").alias("pair_id")))
    expected = postings.join(
        broadcast_if_small(pairs), F.col("term") == F.col("pair.rarest")
    )
    expected = expected.select(
        "pair_id",
        "doc_id",
        F.col("position").alias("anchor"),
        F.col("pair.second").alias("term"),
        (F.col("position") + F.col("pair.gap")).alias("place"),
    )
    term_postings = _filter_postings(postings, pairs.select("pair.second"))
    matches = _intersect(expected, term_postings, slop, ["pair_id", "doc_id", "anchor"])
    return (
        (matches.distinct() if slop else matches)
        .join(phrase_pairs.join(pairs, "pair"), "pair_id")
        .select(
            "phrase_id", "doc_id", (F.col("anchor") - F.col("offset")).alias("start")
        )
    )


def _verify_candidates(
    postings: DataFrame, plans: DataFrame, candidates: DataFrame, slop: int
) -> DataFrame:
    """Return the candidates for which every term of the phrase matches."""
    steps = plans.select(
        "phrase_id", F.size("steps").alias("n_terms"), F.inline("steps")
    )
    term_postings = prefilter(
        _filter_postings(postings, steps.select("term")), candidates.select("doc_id")
    )
    expected = candidates.join(broadcast_if_small(steps), "phrase_id")
    expected = expected.withColumn("place", F.col("start") + F.col("offset"))
    group_cols = ["phrase_id", "doc_id", "start", "n_terms"]
    return (
        _intersect(expected, term_postings, slop, [*group_cols, "offset", "position"])
        .groupBy(*group_cols)
        .agg(
            F.size(F.collect_set("offset")).alias("n_found"),
            F.sort_array(F.collect_set("position")).alias("positions"),
        )
        .filter("n_found = n_terms")
        .select("phrase_id", "doc_id", "positions")
    )
