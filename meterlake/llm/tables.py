"""Input table definitions for a training corpus."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, FloatType, StructType

from meterlake.sources.dataset import InputTable


class CorpusTable(InputTable):
    """An externally written input table whose numeric widths may differ from the declared schema."""

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table and cast it to the declared schema, preserving embedding precision."""
        df = spark.read.parquet(self.path(data_dir))
        vector_fields = {
            field.name: field for field in df.schema if field.name == "embedding"
        }
        return df.to(
            StructType([vector_fields.get(field.name, field) for field in self.schema])
        )


def _define_table(name: str, **column_types) -> CorpusTable:
    schema = StructType()
    for column, data_type in column_types.items():
        schema.add(column, data_type)
    return CorpusTable(name, schema)


DOCUMENTS = _define_table(
    "documents",
    doc_id="long",
    text="string",
    lang="string",
    source="string",
    n_chars="long",
)
EMBEDDINGS = _define_table(
    "embeddings", vec_id="long", embedding=ArrayType(FloatType()), label="integer"
)
LABELS = _define_table("labels", doc_id="long", quality="integer", toxic="integer")
CONVERSATIONS = _define_table(
    "conversations", conv_id="long", turn="long", role="string", text="string"
)
