"""Checkpoints for pipeline stages, so that a run can be inspected and resumed after an interruption."""

import json
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from vitrine import storage
from vitrine.llm.workspace import write_table

SUMMARY_SCHEMA = "step int, stage string, rows bigint, folder string"


@dataclass(frozen=True)
class StageCheckpoints:
    """A checkpoint directory with each completed stage's output and a manifest recording its lineage.

    A checkpoint is committed only once its manifest exists, so partially written output is recomputed. Nothing
    is ever deleted. Use a new directory when the corpus or the code changes.
    """

    spark: SparkSession
    path: str

    def result(
        self, data_dir: str, stages: Sequence[str], compute: Callable[[], DataFrame]
    ) -> DataFrame:
        """Load the output of ``stages`` for a corpus, calling ``compute`` to create the checkpoint if it is missing."""
        lineage = {
            "corpus": storage.qualify_path(self.spark, data_dir),
            "stages": list(stages),
        }
        manifest_name = f"{len(stages)}.json"
        if not storage.exists(self.spark, f"{self.path}/{manifest_name}"):
            folder = f"{len(stages)}-{stages[-1]}-{uuid.uuid4().hex}"
            df = write_table(compute(), f"{self.path}/{folder}")
            manifest = {
                "origin": lineage,
                "folder": folder,
                "rows": df.count(),
                "schema": df.schema.jsonValue(),
            }
            storage.write_text(
                self.spark, f"{self.path}/{manifest_name}", json.dumps(manifest)
            )
        manifest = self._note(manifest_name)
        if manifest["origin"] != lineage:
            raise ValueError(
                f"{self.path} holds the progress of another run: {manifest['origin']}"
            )
        reader = self.spark.read.schema(StructType.fromJson(manifest["schema"]))
        return reader.parquet(storage.escape_glob(f"{self.path}/{manifest['folder']}"))

    def summary(self) -> DataFrame:
        """List each completed ``stage`` with its 1-based ``step``, output row count (``rows``) and ``folder``."""
        manifests = map(
            self._note, storage.list_matches(self.spark, self.path, "*.json")
        )
        completed = (
            (manifest["origin"]["stages"], manifest["rows"], manifest["folder"])
            for manifest in manifests
        )
        steps = sorted(
            (len(stages), stages[-1], rows, f"{self.path}/{folder}")
            for stages, rows, folder in completed
        )
        return self.spark.createDataFrame(steps, SUMMARY_SCHEMA)

    def _note(self, name: str) -> dict:
        return json.loads(storage.read_text(self.spark, f"{self.path}/{name}"))
