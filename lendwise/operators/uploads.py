"""Load batches of loans noted offline, each inserted whole or refused whole.

Batches are decided as if one by one in order of batch_no.  What is wrong with a row
whatever other batches do is joined in once and refuses its batch.  The others
compete for loan ids only: a batch that is the first remaining one for all its ids
is accepted, batches that share an id with it are refused, and the rounds repeat
until none is left.  Each round settles at least the first batch that remains.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendwise.functions.columns import trimmed_length
from lendwise.schema import ISSUED_STATUS
from lendwise.session import ensure_checkpoint_dir


@dataclass
class Upload:
    batches: DataFrame       # batch_no, loans, accepted
    new_loans: DataFrame     # rows of accepted batches, as loans
    refused: DataFrame       # rows that caused a refusal, with the reason


def _known(uploads: DataFrame, column: str, table: DataFrame, key: str) -> DataFrame:
    """Adds `_known_<column>`, null unless `table` has the value; only uploaded values are looked up."""
    wanted = uploads.select(F.col(column).alias(key)).distinct()
    found = table.select(key).join(wanted, key, "left_semi").distinct().select(F.col(key).alias(f"_known_{column}"))
    return uploads.join(found, F.col(column) == F.col(f"_known_{column}"), "left")


def _own_faults(uploads: DataFrame, members: DataFrame, books: DataFrame, employees: DataFrame) -> DataFrame:
    """The uploads with `reason`: what is wrong with a row whatever the loans hold, or null."""
    references = {"issued_member_id": (members, "member_id"), "issued_book_isbn": (books, "isbn"),
                  "issued_emp_id": (employees, "emp_id")}
    rows = uploads
    for column, (table, key) in references.items():
        rows = _known(rows, column, table, key)
    repeated = (uploads.groupBy("batch_no", "issued_id").count().where("count > 1")
                .select("batch_no", "issued_id", F.lit(True).alias("_repeated")))
    return (rows.join(repeated, ["batch_no", "issued_id"], "left").withColumn("reason", F.coalesce(
        F.when(F.col("issued_id").isNull(), "issued_id missing"),
        F.when(F.col("_repeated"), "issued_id repeated in the batch"),
        *[F.when(F.col(c).isNotNull() & F.col(f"_known_{c}").isNull(), f"{c} unknown") for c in references],
        *[F.when(trimmed_length(c) > n, f"{c} longer than {n}") for c, n in ISSUED_STATUS.limits.items()])))


def import_uploads(uploads: DataFrame, issued: DataFrame, members: DataFrame, books: DataFrame, employees: DataFrame) -> Upload:
    """Decide all batches of `uploads`.  A batch is refused when one of its loan ids is
    null, repeated in it or taken, a text is over its limit, or a member, book or
    employee is given but unknown.  A refused batch leaves its ids free."""
    ensure_checkpoint_dir(uploads.sparkSession)
    rows = (_own_faults(_known(uploads, "issued_id", issued, "issued_id"), members, books, employees)
            .withColumn("reason", F.coalesce("reason", F.when(F.col("_known_issued_id").isNotNull(), "issued_id already in use")))
            .select("upload_seq", "batch_no", *ISSUED_STATUS.columns, "reason").checkpoint())

    faulty = rows.where("reason is not null").select("batch_no").distinct()
    remaining = rows.join(faulty, "batch_no", "left_anti").select("batch_no", "issued_id").checkpoint()
    accepted = remaining.limit(0)
    while not remaining.isEmpty():
        first = remaining.groupBy("issued_id").agg(F.min("batch_no").alias("_first"))
        waiting = remaining.join(first, "issued_id").where(F.col("_first") < F.col("batch_no")).select("batch_no")
        chosen = remaining.join(waiting, "batch_no", "left_anti").checkpoint()
        accepted = accepted.union(chosen)
        beaten = remaining.join(chosen.select("issued_id"), "issued_id", "left_semi").select("batch_no")
        remaining = remaining.join(beaten, "batch_no", "left_anti").checkpoint()

    # Each id is accepted at most once.
    taken = accepted.select("issued_id", F.col("batch_no").alias("_taken_by"))
    wins = accepted.select("batch_no").distinct().withColumn("_accepted", F.lit(True))
    judged = (rows.join(wins, "batch_no", "left").join(taken, "issued_id", "left")
              .withColumn("reason", F.coalesce("reason", F.when(F.col("_taken_by") < F.col("batch_no"), "issued_id already in use"))))
    return Upload(
        batches=judged.groupBy("batch_no").agg(F.count(F.lit(1)).alias("loans"),
                                               F.coalesce(F.bool_or("_accepted"), F.lit(False)).alias("accepted")),
        new_loans=judged.where("_accepted").select(*ISSUED_STATUS.columns),
        refused=judged.where("reason is not null").select("upload_seq", "batch_no", *ISSUED_STATUS.columns, "reason"))


@dataclass
class Correction:
    batches: DataFrame       # batch_no, loans, applied, changed
    loans: DataFrame         # all loans, with the corrected values
    refused: DataFrame       # rows that kept a batch from being applied, with the reason


def correct_loans(uploads: DataFrame, issued: DataFrame, members: DataFrame, books: DataFrame, employees: DataFrame) -> Correction:
    """Import the uploads, then take the refused batches as corrections, in order of batch_no.

    A correction replaces all values of loans that earlier batches brought.  It is applied whole
    if every row names such a loan, once in the batch, and breaks no other rule of the import.
    Which corrections apply doesn't depend on each other, so all are judged together; an id's
    last applied correction holds, and each is compared with the one before it."""
    imported = import_uploads(uploads, issued, members, books, employees)
    batches = imported.batches.checkpoint()
    rows = uploads.join(batches.select("batch_no", "accepted"), "batch_no")
    # each id was accepted from one batch at most, as one row
    values = F.struct(*[c for c in ISSUED_STATUS.columns if c != "issued_id"])
    loaded = rows.where("accepted").select("issued_id", F.col("batch_no").alias("_loaded_in"), values.alias("_values"))
    judged = (_own_faults(rows.where(~F.col("accepted")), members, books, employees)
              .select("upload_seq", "batch_no", *ISSUED_STATUS.columns, "reason")
              .join(loaded, "issued_id", "left")
              .withColumn("reason", F.coalesce("reason", F.when(
                  ~F.coalesce(F.col("_loaded_in") < F.col("batch_no"), F.lit(False)), "issued_id not loaded by an earlier batch")))
              .checkpoint())
    faulty = judged.where("reason is not null").select("batch_no").distinct()
    applied = judged.join(faulty, "batch_no", "left_anti").withColumn("_new", values)
    in_order = Window.partitionBy("issued_id").orderBy("batch_no")
    steps = (applied.withColumn("_before", F.coalesce(F.lag("_new").over(in_order), "_values"))
             .withColumn("_last", F.lead("batch_no").over(in_order).isNull())
             .select("batch_no", "issued_id", "_new", "_last", (~F.col("_new").eqNullSafe(F.col("_before"))).alias("_changed")).checkpoint())
    changed = steps.groupBy("batch_no").agg(F.count_if("_changed").alias("changed"), F.lit(True).alias("applied"))
    corrected = steps.where("_last").select("issued_id", "_new.*").select(*ISSUED_STATUS.columns)
    kept = issued.select(*ISSUED_STATUS.columns).unionByName(
        imported.new_loans.join(corrected.select("issued_id"), "issued_id", "left_anti"))
    return Correction(
        batches=(judged.groupBy("batch_no").agg(F.count(F.lit(1)).alias("loans")).join(changed, "batch_no", "left")
                 .select("batch_no", "loans", F.coalesce("applied", F.lit(False)).alias("applied"), F.coalesce("changed", F.lit(0)).alias("changed"))),
        loans=kept.unionByName(corrected),
        refused=judged.where("reason is not null").select("upload_seq", "batch_no", *ISSUED_STATUS.columns, "reason"))
