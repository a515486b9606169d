"""Helpers for building small test corpora. All text is synthetic."""

import random
from itertools import product

import duckdb
from pyspark.sql.functions import create_map, lit

from tillhouse.sources.inputs import create_literal_df

SYLLABLES = {
    "north": ["ka", "ko", "ku", "ti", "ta", "kin", "tok", "ik"],
    "south": ["ma", "mé", "lu", "lo", "ña", "mul", "ol", "ém"],
    "east": ["да", "бо", "ру", "ри", "дор", "бу", "ар", "ди"],
}

# Column names that the operators also use, included to catch name collisions.
CONFLICTING_COLUMNS = (
    "row key node digest content text_hash bucket copies kept keep_id size score n_words count "
    "value component component_id start end spans weight label uses _portions"
).split()


def generate_text(seed, num_words=60, language="north"):
    """Generate deterministic text in a synthetic language from the given seed."""
    vocabulary = [
        "".join(syllables) for syllables in product(SYLLABLES[language], repeat=3)
    ]
    return " ".join(random.Random(seed).choices(vocabulary, k=num_words))


def edge_case_rows(first_id=9000):
    """Return rows covering null, empty and very long text, duplicate rows and ids, and null ids."""
    texts = [
        None,
        "",
        " \t\n",
        "?!",
        "😀 梦 é\x00",
        "x" * 3000,
        generate_text("long", 30_000),
    ]
    rows = list(enumerate(texts, start=first_id))
    duplicate_row_id = first_id + 10
    reused_id = first_id + 11
    rows += [(duplicate_row_id, generate_text("again"))] * 2 + [
        (reused_id, generate_text("one")),
        (reused_id, generate_text("other")),
    ]
    return [*rows, (None, generate_text("nameless")), (None, None)]


def make_documents_df(spark, rows, schema="doc_id long, text string"):
    """Build a multi-partition DataFrame from rows, adding conflicting columns and a map column."""
    df = create_literal_df(spark, rows, schema)
    extra_columns = {
        name: lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns
    }
    return df.withColumns(
        {**extra_columns, "tags": create_map(lit("a"), lit(1))}
    ).repartition(3)


def run_sql(data_dir, statement):
    """Run DuckDB SQL against the documents and benchmark tables in `data_dir`."""
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return connection.sql(statement).to_arrow_table()
