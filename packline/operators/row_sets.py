"""Sets of sheet rows, small enough to be sent to every task.

Sheet rows are numbered without large gaps, so a set of them is kept as bits: 64 rows share
one number, 64 such numbers one page.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from packline.session import materialize

MAX_WORDS = 8_000_000  # of 64 rows each; about 16 bytes a word in every executor


def _word(row_no: Column) -> Column:
    return F.shiftright(row_no, 6)


def _page(row_no: Column) -> Column:
    return F.shiftright(row_no, 12)


def _place(row_no: Column) -> Column:
    return row_no.bitwiseAND(F.lit(63)).cast("int")


def _set_of(rows: DataFrame, bits: Column) -> DataFrame | None:
    words = rows.where("row_no is not null").groupBy(_word(F.col("row_no")).alias("word")).agg(
        bits.alias("bits")).where("bits != 0")
    pages = materialize(words.groupBy(F.shiftright("word", 6).alias("page")).agg(
        F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("words")))
    size = pages.agg(F.sum(F.size("words"))).first()[0] or 0
    return pages if size <= MAX_WORDS else None


def _bit() -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), _place(F.col("row_no")))


def row_set(rows: DataFrame) -> DataFrame | None:
    """The row numbers of rows as a set; None where it is too large to be sent to every task."""
    return _set_of(rows, F.bit_or(_bit()))


def repeated_rows(rows: DataFrame) -> DataFrame | None:
    """The row numbers that occur more than once, as a set like that of row_set.

    Of 64 neighbours, those that occur an even number of times are found by their parity.  Where
    the count shows that one occurs three times or more, all 64 are taken as repeated.
    """
    seen, odd = F.bit_or(_bit()), F.bit_xor(_bit())
    even = seen.bitwiseXOR(odd)
    twice_at_most = F.count(F.lit(1)) == F.bit_count(odd) + 2 * F.bit_count(even)
    return _set_of(rows, F.when(twice_at_most, even).otherwise(seen))


def join_rows(rows: DataFrame, chosen: DataFrame, how: str) -> DataFrame:
    """Rows whose number is in the set (how = 'left_semi') or is not (how = 'left_anti')."""
    row_no = rows["row_no"]
    bits = F.try_element_at(chosen["words"], _word(row_no))
    return rows.join(F.broadcast(chosen), (_page(row_no) == chosen["page"]) & (F.getbit(bits, _place(row_no)) == 1), how)
