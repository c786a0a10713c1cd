import csv
import random
import re
import unicodedata

from pyspark.sql import functions as F

from boxspark.functions import labels, text
from boxspark.functions.delimited import split_fields
from boxspark.sources.literals import create_local_dataframe


def apply_column_function(spark, values, column_fn):
    df = create_local_dataframe(spark, [(value,) for value in values], "value string")
    return [row[0] for row in df.select(column_fn(F.col("value"))).collect()]


def normalize_name(name):
    ascii_name = (
        unicodedata.normalize("NFKD", name or "").encode("ascii", "ignore").decode()
    )
    return re.sub(r"\s+", " ", ascii_name.upper(), flags=re.ASCII).strip(" ")


def test_name_folding_matches_unicode_normalisation_for_all_decomposable_characters(
    spark,
):
    chars = [
        chr(c) for c in range(0x20000) if c < 0x250 or unicodedata.decomposition(chr(c))
    ]
    names = [None, "", " Peña\xa0 Núñez,\tØRIA\n", "ﬁ½ ™", "a ́ b", "漢 字", *chars]
    names += [f"a{char} b" for char in chars]
    assert apply_column_function(spark, names, text.fold_name) == [
        normalize_name(name) for name in names
    ]
    assert apply_column_function(spark, names, text.folds_to_nothing) == [
        not normalize_name(name) for name in names
    ]


def test_strips_only_outer_delimiters_from_bytes_and_list_literals(spark):
    players = ["b'ANA'", 'b"O\'NEIL"', "bea", "b'ANA''", "ANA'\n"]
    expected = ["ANA", "O'NEIL", "bea", "ANA'", "ANA'\n"]
    assert apply_column_function(spark, players, text.strip_bytes_literal) == expected
    teams = ["['OWLS']", '["L\'OWL"]']
    assert apply_column_function(spark, teams, text.strip_list_literal) == [
        "OWLS",
        '["L\'OWL"]',
    ]


def test_split_fields_matches_csv_module(spark):
    rng = random.Random(1)
    lines = ["".join(rng.choices('a ;;""', k=rng.randint(1, 12))) for _ in range(3000)]
    assert apply_column_function(spark, lines, split_fields) == [
        next(csv.reader([line], delimiter=";")) for line in lines
    ]


def test_numbered_labels_are_zero_padded_without_truncation(spark):
    label = F.expr(labels.numbered_label("'Jornada'", "int(value)"))
    assert apply_column_function(spark, ["7", "123"], lambda _: label) == [
        "Jornada 07",
        "Jornada 123",
    ]
