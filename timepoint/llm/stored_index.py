"""A suffix index persisted across runs, so that a growing corpus is indexed incrementally.

The index directory holds the levels, plus the texts and seed suffixes of each batch. All of these
are immutable. A batch is committed by publishing the next numbered *state* file, which references
them, so a failed run leaves the index unchanged. If two runs are concurrent, the second to commit
fails and can be retried.
"""

import json
import uuid
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timepoint.llm.anchors import AnchorSelector
from timepoint.llm.rows import DOCUMENT_KEY_TYPE, document_key
from timepoint.llm.suffix_index import SuffixIndex
from timepoint.operators.joins import Lookup
from timepoint.storage import files
from timepoint.storage.workspace import materialize

_STATES_DIR = "_states"
_MANAGED_PREFIXES = ("batch_", "suffix_level_")
_BATCH_TABLE_SCHEMAS = {
    "texts": "doc_id bigint, text string",
    "seeds": f"doc {DOCUMENT_KEY_TYPE}, anchor int, head_hash bigint",
}


@dataclass
class _IndexState:
    """Index metadata: level sizes, batch folders and checksums, keyed by name, oldest first."""

    window: int
    shards: int | None = None
    levels: dict[str, int] = field(default_factory=dict)
    folders: dict[str, str] = field(default_factory=dict)
    checksums: dict[str, int] = field(default_factory=dict)


class StoredIndex:
    """A persistent suffix index in a directory, which does not have to exist yet."""

    def __init__(self, spark: SparkSession, folder: str, anchoring: AnchorSelector):
        self.spark = spark
        self.folder = files.qualify_path(spark, folder)
        self.anchoring = anchoring

    def add(self, docs: DataFrame, batch: str) -> None:
        """Index a batch's ``doc_id`` and ``text``. A no-op if already indexed under this name."""
        state = self._state()
        texts = docs.selectExpr("bigint(doc_id) AS doc_id", "string(text) AS text")
        checksum = _checksum(texts)
        if state.checksums.setdefault(batch, checksum) != checksum:
            raise ValueError(f"the index has other documents as batch {batch}")
        if batch in state.folders:
            return

        batch_dir = state.folders[batch] = f"batch_{uuid.uuid4().hex}"
        texts.write.parquet(f"{self.folder}/{batch_dir}/texts", compression="zstd")
        with SuffixIndex(
            self.spark, self.anchoring, self.folder, state.shards
        ) as index:
            for name, size in state.levels.items():
                index.reopen(name, size)
            seeds = index.add(self._read("texts", [batch_dir]))
            seeds.write.parquet(f"{self.folder}/{batch_dir}/seeds", compression="zstd")
            state.shards = index.shards
            state.levels = {level.name: level.size for level in index.levels}
        path = f"{self.folder}/{_STATES_DIR}/{len(state.folders):09d}.json"
        files.publish_text(self.spark, path, json.dumps(asdict(state)))

    def candidates(self, batch: str) -> tuple[DataFrame, DataFrame]:
        """Return the documents and seeds, up to ``batch``, needed to find all of its duplicates.

        A level exposes only one suffix per head. Other suffixes with that head were emitted as
        seeds when they were indexed, so they are looked up in the stored seeds.
        """
        folders = self._state().folders
        batch_dirs = list(folders.values())[: list(folders).index(batch) + 1]
        head_hashes = (
            self._read("seeds", batch_dirs[-1:]).select("head_hash").distinct()
        )
        seeds = Lookup(head_hashes, ["head_hash"]).join(
            self._read("seeds", batch_dirs), "left_semi"
        )
        seeds = materialize(seeds.distinct())
        texts = self._read("texts", batch_dirs).withColumn("doc", document_key())
        candidate_docs = Lookup(seeds.select("doc").distinct(), ["doc"])
        return candidate_docs.join(texts, "left_semi").drop("doc"), seeds

    def superseded_folders(self) -> list[str]:
        """List directories left by merges and failed runs. Delete only while no run is active."""
        state = self._state()
        unreferenced = set(files.list_dir(self.spark, self.folder))
        unreferenced -= {*state.levels, *state.folders.values()}
        return [
            f"{self.folder}/{name}"
            for name in sorted(unreferenced)
            if name.startswith(_MANAGED_PREFIXES)
        ]

    def _state(self) -> _IndexState:
        states_dir = f"{self.folder}/{_STATES_DIR}"
        if not (state_files := files.list_dir(self.spark, states_dir)):
            return _IndexState(self.anchoring.window)
        state = _IndexState(
            **json.loads(files.read_text(self.spark, f"{states_dir}/{state_files[-1]}"))
        )
        if state.window != self.anchoring.window:
            raise ValueError(f"the index was built for repeats of {state.window} bytes")
        return state

    def _read(self, table: str, batch_dirs: list[str]) -> DataFrame:
        paths = [f"{self.folder}/{batch_dir}/{table}" for batch_dir in batch_dirs]
        return files.read_folders(self.spark, _BATCH_TABLE_SCHEMAS[table], paths)


def _checksum(texts: DataFrame) -> int:
    """Compute an order-independent checksum of the rows."""
    hash_sum = F.sum(F.xxhash64(document_key()).cast("decimal(38, 0)"))
    return int(texts.agg(hash_sum).first()[0] or 0)
