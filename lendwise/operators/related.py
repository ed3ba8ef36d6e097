"""Books that the same readers borrow."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendwise.functions.columns import ROWS_PER_PART
from lendwise.session import ensure_checkpoint_dir

BOOKS_PER_PLACE = 1000
"""The pairs of a reader with more books are found in several places."""


def related_books(loans: DataFrame, k: int = 5) -> DataFrame:
    """isbn, rank, related_isbn, common_readers and likeness: for each book, up to `k` others
    with at least two readers in common, those with the largest share of common readers first.

    likeness is the number of common readers over the number of readers of either book.  Ties
    go to more common readers, then to the smaller ISBN.  `loans` has member_id and isbn; rows
    that lack one don't count, and repeated loans count once.

    Pairs of books are found through their readers.  An account that borrows a large part of
    the library, such as a school's, would pair nearly all of its books.  But two related books
    share a second reader too, so each book leaves out the busiest of its readers, and only
    the others have to bring a pair up.  Whether both left out the same one is added at the end.

    Readers are dealt out by the number of their pairs, so no task holds more of these in a larger library."""
    read = loans.where("member_id is not null and isbn is not null").select("member_id", "isbn").distinct()
    read = read.join(read.groupBy("member_id").agg(F.count(F.lit(1)).alias("books")), "member_id")
    ensure_checkpoint_dir(read.sparkSession)
    read = read.checkpoint()
    books = (read.groupBy("isbn").agg(F.count(F.lit(1)).alias("readers"), F.max(F.struct("books", "member_id")).alias("top"))
             .select("isbn", "readers", F.col("top.member_id").alias("busiest")))
    read = (read.join(books, "isbn")
            .select("member_id", "books", F.struct("isbn", "readers", "busiest").alias("book"),
                    (F.col("member_id") == F.col("busiest")).alias("left_out"))
            .checkpoint())

    parts = int(read.where("not left_out").agg(F.sum("books")).first()[0] or 0) // (2 * ROWS_PER_PART) + 1
    places = F.ceil(F.col("books") / BOOKS_PER_PLACE)
    one = (read.where("not left_out").select("member_id", F.pmod(F.xxhash64("book.isbn"), places).alias("place"), F.col("book").alias("one"))
           .repartition(parts, "member_id", "place"))
    other = (read.select("member_id", F.explode(F.sequence(F.lit(0).cast("long"), places - 1)).alias("place"), F.col("book").alias("other"), "left_out")
             .repartition(parts, "member_id", "place"))
    # a pair that neither book leaves this reader out of would come up twice
    once = (F.col("one.isbn") < F.col("other.isbn")) | F.col("left_out")
    pairs = (one.join(other, ["member_id", "place"]).where(once & (F.col("one.isbn") != F.col("other.isbn")))
             .groupBy(F.least("one", "other").alias("one"), F.greatest("one", "other").alias("other"))
             .agg(F.count(F.lit(1)).alias("found"))
             .withColumn("common_readers", F.col("found") + (F.col("one.busiest") == F.col("other.busiest")).cast("long"))
             .where("common_readers >= 2")
             .withColumn("likeness", F.col("common_readers") / (F.col("one.readers") + F.col("other.readers") - F.col("common_readers"))))

    ways = F.array(*[F.struct(F.col(f"{a}.isbn").alias("isbn"), F.col(f"{b}.isbn").alias("related_isbn"))
                     for a, b in (("one", "other"), ("other", "one"))])
    best = Window.partitionBy("isbn").orderBy(F.desc("likeness"), F.desc("common_readers"), "related_isbn")
    return (pairs.select(F.explode(ways).alias("way"), "common_readers", "likeness").select("way.*", "common_readers", "likeness")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("isbn", "rank", "related_isbn", "common_readers", "likeness"))
