"""Turn raw documents into training sequences: language filtering, three deduplication passes, and packing.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last
preserve the input columns, whatever their names, including null values. Texts are never truncated, and an empty
input produces an empty output at every stage.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import char_length, col, size, struct, when

from ordermill.llm import queries
from ordermill.llm.frames import read_corpus_table
from ordermill.llm.line_dedup import remove_repeated_lines
from ordermill.llm.simhash import drop_near_duplicates
from ordermill.llm.substring_dedup import remove_repeated_spans
from ordermill.session import build_session
from ordermill.sources.scratch import release_scratch, scratch_folder, temporary_steps
from ordermill.sources.tables import table_path

# 50 three-letter words plus spaces, so that any duplicate passage of more than 50 typical words is removed.
PASSAGE_BYTES = 200


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, contain no letters, or are far from every language in the training labels.

    Empty texts are dropped too. Duplicate rows and rows without a label or id are classified like any other.
    Ties between languages are broken by language name. The held-out third is excluded from training; if that
    leaves no labels, every text containing a letter is kept.
    """
    return docs.filter(~queries.fit_predict_language(docs)["rejected"])


def delete_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep only the first occurrence of each line, alone or in a run, and drop documents that become blank.

    Null and empty texts are unchanged. Documents are ordered by id, nulls last, with ties broken by a hash of the
    text. Duplicate rows are treated as one document and all get the same result.
    """
    return _restore_edited_docs(
        docs, remove_repeated_lines(_nest_metadata(docs)), "repeated_lines"
    )


def keep_one_near_duplicate(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id (nulls last) in each cluster of near duplicates.

    Exact duplicates form a cluster, and all null, empty and blank texts share a single cluster. Ties on id are
    broken by a hash of the text, then by the remaining columns.
    """
    return drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove the remaining duplicate passages of 200 bytes or more, and drop documents that become blank.

    Every occurrence is removed, so ids and tie-breaking are irrelevant and duplicate rows of that size are all
    dropped. Null, empty and shorter texts are unchanged.
    """
    return _restore_edited_docs(
        docs,
        remove_repeated_spans(_nest_metadata(docs), PASSAGE_BYTES),
        "repeated_spans",
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and return each chunk's position in the packed 2,048-token sequences.

    Every row is packed, including duplicates and rows without an id. A null or empty text yields only the end token,
    and a long text is split into several chunks. Chunks of equal length are placed in read order.
    """
    return queries.packing_layout(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", delete_repeated_lines),
    ("simhash_near_dedup", keep_one_near_duplicate),
    ("suffix_array_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final result.

    Each result is written as ``<stage>.parquet`` under ``output_dir`` (scratch space by default) and read back.
    A stage's temporary files are removed as soon as its result is written.
    """
    output_dir = output_dir or scratch_folder(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with temporary_steps():
            stage(spark, docs, sf_dir).write.parquet(table_path(output_dir, name))
        docs = read_corpus_table(spark, output_dir, name)
    return docs


def _nest_metadata(docs: DataFrame) -> DataFrame:
    """Select the id and text, nesting the other columns in a struct so operator outputs cannot overwrite them."""
    nested_df = docs.select("doc_id", "text", struct("*").alias("others"))
    return nested_df.withColumn("others", col("others").dropFields("text"))


def _restore_edited_docs(
    docs: DataFrame, edited_df: DataFrame, removed_col: str
) -> DataFrame:
    """Restore the columns of ``docs`` with updated text and ``n_chars``, dropping documents that became blank."""
    is_unchanged = size(removed_col) == 0
    columns = {name: col("others")[name] for name in docs.columns} | {
        "text": col("text")
    }
    if "n_chars" in columns:
        length = char_length("text").cast(docs.schema["n_chars"].dataType)
        columns["n_chars"] = when(is_unchanged, columns["n_chars"]).otherwise(length)
    filtered_df = edited_df.filter(is_unchanged | col("text").rlike(r"\S"))
    return filtered_df.select(*(column.alias(name) for name, column in columns.items()))


def main() -> None:
    """Run the pipeline in its own Spark session."""
    parser = argparse.ArgumentParser(
        description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter
    )
    parser.add_argument("corpus", help="the folder that holds documents.parquet")
    parser.add_argument(
        "output", help="a new folder for the result of each stage, as Parquet"
    )
    args = parser.parse_args()
    with build_session() as spark:
        run(spark, args.corpus, args.output)
        release_scratch(spark)


if __name__ == "__main__":
    main()
