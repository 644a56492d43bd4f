"""Turn raw documents into a training corpus, stage by stage.

Each stage reads what the stage before it wrote, so a failed run can go on from the last one.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablework.llm.common import read
from tablework.llm.contamination import without_contaminated
from tablework.llm.mixing import mix
from tablework.llm.neardup import without_near_copies
from tablework.llm.privacy import redact
from tablework.llm.quality import good_documents
from tablework.session import scratch_path


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return good_documents(docs, read(spark, folder, "labels", "doc_id", "quality"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return without_near_copies(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that hold passages of the benchmark."""
    return without_contaminated(docs, read(spark, folder, "benchmark", "item_id", "text"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data in the texts by its kind, and count the characters anew."""
    return redact(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat and drop documents so that the sources meet their shares."""
    return mix(docs)


STAGES = [
    ("quality", keep_good),
    ("near copies", keep_one_of_each),
    ("decontamination", keep_uncontaminated),
    ("personal data", redact_personal_data),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``; each result is written before the next."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
