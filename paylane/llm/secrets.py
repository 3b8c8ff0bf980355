"""Secret scanning with a ledger of contents already scanned."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylane.session import Staging


@dataclass(frozen=True)
class SecretRule:
    """A pattern whose leftmost non-overlapping matches are findings if ``group`` is long enough.

    A changed pattern needs a new version, so that contents scanned before are scanned again.
    """

    kind: str
    version: int
    pattern: str
    group: int = 0
    least: int = 1

    @property
    def key(self) -> str:
        return f"{self.kind}/{self.version}"

    def spans(self, text: str) -> Iterator[tuple[int, int]]:
        for m in re.finditer(self.pattern, text, re.ASCII):
            if m.end(self.group) - m.start(self.group) >= self.least:
                yield m.span()


RULES = (
    SecretRule("assign", 1, r"""(?i:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""", 2, 6),
    SecretRule("access", 1, r"AKIA[A-Z0-9]+", 0, 20),
    SecretRule("hex", 1, r"[0-9a-f]+", 0, 24),
    SecretRule("private_key", 1, r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----(?:[A-Za-z0-9+/=\s]*-----END (?:[A-Z]+ )*PRIVATE KEY-----)?"),
    SecretRule("web_token", 1, r"\beyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]*"),
)

_FINDING = "array<struct<kind:string,version:int,start:long,end:long>>"


def scan_versions(spark: SparkSession, versions: DataFrame, ledger_path: str, rules: tuple[SecretRule, ...] = RULES,
                  text_col: str = "text") -> DataFrame:
    """Findings of every row of ``versions``, scanning only contents and rules not in the ledger.

    A row is one version of one file or document. Its content is known by the SHA-256 of its text
    (null: empty), so a content that many paths or versions share is scanned once. The ledger is a
    Parquet table of (``blob``, ``rules`` scanned, ``findings``) that each call appends to; it starts
    empty if the folder doesn't exist. Returns all columns of ``versions`` but the text, with ``blob``
    and ``findings`` (kind, version, start, end; code points, end exclusive) of the given rules, by
    start, then in the order of the rules.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    keys = F.array(*(F.lit(r.key) for r in rules))
    blobs = versions.select(F.unhex(F.sha2(text, 256)).alias("blob"), text.alias("text")).groupBy("blob").agg(
        F.first("text").alias("text"))
    seen = _ledger(spark, ledger_path)
    if seen is None:
        pending = blobs.select("blob", "text", keys.alias("rules"))
    else:
        done = seen.select("blob", F.explode("rules").alias("rule")).groupBy("blob").agg(F.collect_set("rule").alias("done"))
        pending = blobs.join(done, "blob", "left").select(
            "blob", "text", F.array_except(keys, F.coalesce("done", F.array().cast("array<string>"))).alias("rules")
        ).where("size(rules) > 0")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[{"kind": r.kind, "version": r.version, "start": start, "end": end}
                      for r in rules if r.key in todo for start, end in r.spans(text)]
                     for text, todo in zip(batch["text"].to_pylist(), batch["rules"].to_pylist())]
            kind = pa.list_(pa.struct([("kind", pa.string()), ("version", pa.int32()), ("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays([batch["blob"], batch["rules"], pa.array(found, kind)],
                                             ["blob", "rules", "findings"])

    pending.mapInArrow(scan, f"blob binary, rules array<string>, findings {_FINDING}").write.mode("append").parquet(ledger_path)

    wanted = {r.key: i for i, r in enumerate(rules)}
    rank = F.element_at(F.create_map(*(F.lit(x) for k, i in wanted.items() for x in (k, i))), F.col("key"))
    each = _ledger(spark, ledger_path).where("size(findings) > 0").select("blob", F.explode("findings").alias("f"))
    findings = (each.withColumn("key", F.concat_ws("/", "f.kind", "f.version")).where(F.col("key").isin(*wanted))
                .groupBy("blob").agg(F.array_sort(F.collect_set(F.struct(
                    F.col("f.start").alias("start"), rank.alias("rank"), F.col("f.end").alias("end"),
                    F.col("f.kind").alias("kind"), F.col("f.version").alias("version")))).alias("findings")))
    paths = versions.select(*(F.col(f"`{c}`") for c in versions.columns if c not in (text_col, "blob", "findings")),
                            F.unhex(F.sha2(text, 256)).alias("blob"))
    return paths.join(findings, "blob", "left").withColumn("findings", F.coalesce(F.transform("findings", lambda f: F.struct(
        f.kind.alias("kind"), f.version.alias("version"), f.start.alias("start"), f.end.alias("end"))),
        F.array().cast(_FINDING)))


def _ledger(spark: SparkSession, path: str) -> DataFrame | None:
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    if not target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target):
        return None
    return spark.read.schema(f"blob binary, rules array<string>, findings {_FINDING}").parquet(path)


def secret_spans(spark: SparkSession, docs: DataFrame, ledger_path: str | None = None,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Findings of ``docs`` as counts per kind, span lists and a digest of the spans of three kinds.

    Returns per row: the id, ``n_assign``, ``n_access``, ``n_hex``, ``base_sha256`` (of those three
    kinds' spans) and ``spans`` (all kinds), spans written ``kind:start:end`` and joined by commas.
    Without a ledger path the run starts from an empty ledger.
    """
    ledger = ledger_path or f"{Staging(spark, 'secrets').path}/ledger"
    found = scan_versions(spark, docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), ledger)

    def count(kind: str):
        return F.size(F.filter("findings", lambda f: f.kind == kind)).cast("long").alias(f"n_{kind}")

    def joined(spans):
        return F.array_join(F.transform(spans, lambda f: F.concat_ws(":", f.kind, f.start, f.end)), ",")

    base = ("assign", "access", "hex")
    return found.select(F.col("id").alias(id_col), *map(count, base),
                        F.sha2(joined(F.filter("findings", lambda f: f.kind.isin(*base))), 256).alias("base_sha256"),
                        joined(F.col("findings")).alias("spans"))
