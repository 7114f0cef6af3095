"""From raw documents to token ids, in five stages.

Each stage takes the session, the output of the previous stage, and the data directory. Its result
is written to Parquet and read back to avoid recomputation. All stages except the last preserve the
input schema and leave null values unchanged. Empty input produces empty output, and texts are
never truncated.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR [--resume]
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from erstwhile import build_session
from erstwhile.llm import bpe
from erstwhile.llm.cluster import stage
from erstwhile.llm.decontamination import drop_contaminated
from erstwhile.llm.jobs import read
from erstwhile.llm.language_id import LanguageIdentifier
from erstwhile.llm.line_dedup import drop_repeated_lines
from erstwhile.llm.simhash import drop_near_duplicates
from erstwhile.sources.files import FileSystem
from erstwhile.sources.workspace import resolve_output_folder


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that are more likely than not to be in one of the corpus languages.

    The model is trained on rows with a ``lang`` label. Texts that are null, empty or have no
    letters are dropped, as are those whose script or spelling is absent from the training data. If
    no row is labeled, every text containing a letter is kept. Duplicate rows are kept or dropped
    together, and a text that ties between two languages is kept.
    """
    return LanguageIdentifier.fit(docs).keep_identified(docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate similar lines, keeping the first occurrence, and drop documents left empty.

    Null, empty and blank texts are dropped. Lines are ordered by ``doc_id`` (nulls first), then by
    position. Duplicate rows count as one document and are all kept. ``n_chars`` is recomputed from
    the new text.
    """
    return drop_repeated_lines(docs, length_column="n_chars")


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each group of exact or near duplicates.

    Null, empty and blank texts form a single group. Null ids sort last, and ties on id are broken
    by a hash of the text.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from the benchmark in the data directory.

    Null and empty texts are kept, ids are ignored, and duplicate rows are kept or dropped together.
    """
    return drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``token_ids``, ``n_tokens`` and the decoded size ``n_bytes`` for each row.

    Null and empty texts produce no tokens. Null ids and duplicate rows are kept; all other columns
    are dropped.
    """
    decoded = bpe.round_trip(docs, bpe.Vocabulary.load())
    size_exprs = (
        "bigint(size(token_ids)) AS n_tokens",
        "bigint(length(decoded)) AS n_bytes",
    )
    return decoded.selectExpr("doc_id", "token_ids", *size_exprs)


STAGES = [
    ("language_id", identify_languages),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("byte_level_bpe", tokenize),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None = None,
    resume: bool = False,
) -> DataFrame:
    """Run all stages on ``documents``, writing one table per stage to ``output_dir``.

    With ``resume``, stages completed by an earlier run on the same input are skipped. Output is
    never overwritten, so delete the directory of an interrupted stage before resuming.
    """
    fs = FileSystem(spark, resolve_output_folder(spark, output_dir))
    docs = read(spark, sf_dir, "documents")
    for name, stage_fn in STAGES:
        path = f"{fs.root}/{name}"
        resume = resume and fs.exists(f"{path}/_SUCCESS")
        docs = (
            spark.read.parquet(path)
            if resume
            else stage(stage_fn(spark, docs, sf_dir), path)
        )
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder of documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output_dir", help="a new folder for the result of every stage")
    parser.add_argument(
        "--resume", action="store_true", help="keep the stages already finished"
    )
    options = parser.parse_args()
    run(build_session(), options.data_dir, options.output_dir, options.resume)
