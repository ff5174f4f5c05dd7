"""Tests for the predefined queries and the corpus pipeline on the sample tables."""

import hashlib
import html
import random
import re
import struct
import zlib

import duckdb
import pyarrow as pa
import pytest
import tokenizers
import xxhash

import corpus_pipeline
from fleetvitals.llm import queries
from fleetvitals.workspace import materialize
from tests.llm.corpus import generate_text, table, tokenizer_file
from tests.support import assert_same_rows, sample_data, values


def run_sql(sql: str, **extra_tables: pa.Table) -> pa.Table:
    with duckdb.connect() as conn:
        for name in ("documents", "embeddings", "labels", "pages"):
            conn.sql(
                f"CREATE VIEW {name} AS FROM '{sample_data('sf0.01')}/{name}.parquet'"
            )
        for name, arrow_table in extra_tables.items():
            conn.register(name, arrow_table)
        return conn.sql(sql).to_arrow_table()


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.top_inner_products, queries.TOP_INNER_PRODUCTS_SQL),
        (queries.boilerplate_removal, queries.BOILERPLATE_REMOVAL_SQL),
        (queries.warc_round_trip, queries.WARC_ROUND_TRIP_SQL),
    ],
    ids=["top_inner_products", "boilerplate_removal", "warc_round_trip"],
)
def test_query_matches_reference_sql(spark, query, sql):
    assert_same_rows(query(spark, sample_data("sf0.01")), run_sql(sql))


def test_main_text_matches_article_element_of_sample_pages(spark):
    def extract_article_text(page_html: str) -> str:
        inner_html = re.search("<article>(.*)</article>", page_html, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    expected = sorted(
        (page["page_id"], extract_article_text(page["html"]))
        for page in run_sql("FROM pages").to_pylist()
    )
    assert (
        values(queries.page_main_text(spark, sample_data("sf0.01")), "page_id", "text")
        == expected
    )


def test_held_out_labels_are_predicted(spark):
    scores = queries.quality_scores(spark, sample_data("sf0.01")).toArrow()
    sql = "SELECT avg((predicted = quality)::INT) AS accuracy FROM scores JOIN labels USING (doc_id) WHERE held_out"
    assert run_sql(sql, scores=scores)["accuracy"][0].as_py() >= 0.97


def test_digests_and_checksums_match_reference_tokenizer(spark):
    data_dir = sample_data("sf0.001")
    reference_tokenizer = tokenizers.Tokenizer.from_file(tokenizer_file())
    texts = values(queries.read_table(spark, data_dir, "documents"), "doc_id", "text")
    ids_by_doc = {
        doc_id: reference_tokenizer.encode(text, add_special_tokens=False).ids
        for doc_id, text in texts
    }

    def compute_digests(ids: list[int]) -> list[str]:
        representations = " ".join(map(str, ids)), reference_tokenizer.decode(
            ids, skip_special_tokens=False
        )
        return [hashlib.sha256(text.encode()).hexdigest() for text in representations]

    assert values(queries.bpe_round_trip(spark, data_dir)) == [
        (doc_id, len(ids), *compute_digests(ids)) for doc_id, ids in ids_by_doc.items()
    ]
    chunks = values(
        queries.curve_packing(spark, data_dir), "doc_id", "start", "length", "ids_crc32"
    )
    assert sum(length for _, _, length, _ in chunks) == sum(
        len(ids) + 1 for ids in ids_by_doc.values()
    )
    for doc_id, start, length, checksum in chunks:
        assert checksum == zlib.crc32(
            struct.pack(
                f"<{length}I", *[*ids_by_doc[doc_id], 1][start : start + length]
            )
        )


def test_fingerprints_are_formatted_as_sixteen_hex_digits(spark, documents, tmp_path):
    texts = ["", "one", "two words"]
    documents(enumerate(texts)).write.parquet(str(tmp_path / "documents.parquet"))
    expected = [
        (i, xxhash.xxh64_hexdigest(text, seed=42) if text else "0" * 16, i)
        for i, text in enumerate(texts)
    ]
    assert values(queries.simhash_duplicates(spark, str(tmp_path))) == expected


@pytest.mark.parametrize(
    "query", [queries.page_main_text, queries.bpe_round_trip, queries.license_findings]
)
def test_row_wise_queries_avoid_shuffles_and_prune_columns(spark, query):
    plan = (
        query(spark, sample_data("sf0.01"))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert "Exchange" not in plan and "lang" not in plan


def test_each_pipeline_stage_handles_edge_case_rows(spark, tmp_path):
    rng = random.Random(1)
    texts = [generate_text(rng, 300) for _ in range(40)]
    # Synthetic documents: prose with a boilerplate header, deliberately corrupted text, duplicates and blanks.
    rows = [
        (doc_id, f"Welcome to our site.\n{text}") for doc_id, text in enumerate(texts)
    ]
    rows += [
        (doc_id, generate_text(rng, 100).upper().replace(" ", "?! "))
        for doc_id in range(40, 80)
    ]
    rows += [
        (80, texts[0] + " More."),
        (81, texts[1]),
        rows[2],
        (82, None),
        (83, ""),
        (None, texts[3] + " Too."),
    ]
    labels = [(doc_id, int(doc_id < 40)) for doc_id in range(80)]
    table(spark, "doc_id bigint, quality int", labels).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    documents_df = table(
        spark,
        "doc_id bigint, text string, lang string, source string, n_chars bigint",
        rows,
    )

    results = [documents_df]
    for name, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], str(tmp_path)), name))
    _, filtered_df, cleaned_df, deduplicated_df, chunks_df = results
    assert (
        filtered_df.dtypes
        == cleaned_df.dtypes
        == deduplicated_df.dtypes
        == documents_df.dtypes
    )
    assert [doc_id for (doc_id,) in values(filtered_df, "doc_id")] == [
        None,
        *sorted([*range(40), 2, 80, 81]),
    ]
    expected = [(None, texts[3] + " Too."), *enumerate(texts)]
    assert values(deduplicated_df, "doc_id", "text", "n_chars", "key") == [
        (*row, len(row[1]), "clash") for row in expected
    ]
    assert values(chunks_df.filter("start = 0"), "doc_id") == values(
        deduplicated_df, "doc_id"
    )


def test_pipeline_runs_on_empty_tables(spark, tmp_path):
    for name in ("documents", "labels"):
        queries.read_table(spark, sample_data("sf0.001"), name).limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert values(corpus_pipeline.run(spark, str(tmp_path))) == []
