"""Document fingerprints that tell how far two versions differ: invertible Bloom lookup sketches of paragraphs.

A sketch has cells, each with the number, the XOR of the digests and the XOR of
the check values of the paragraphs hashed to it; a paragraph goes to three
cells. Subtracting two sketches cancels what the versions share, and peeling
cells that hold one paragraph recovers the digests that differ. The number of
paragraphs bounds the difference, so it sets the size of the sketches that are
subtracted; should peeling get stuck all the same, larger ones are tried.

Cells are rows: only those that hold something exist, and a sketch, a
subtraction and a round of peeling are each an aggregation of them. All rows of
a document stay in one partition, so nothing is shuffled between the rounds.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pluvio.session import checkpoint

FINGERPRINT_CELLS = 12
CELLS_A_PARAGRAPH = 4  # in each third of a sketch that is subtracted; empty cells cost nothing
LEAST_CELLS = 64
PEEL_ROUNDS = 3
PARTITION_ROWS = 4_000  # texts compared in one task: their cells take far more memory than their digests
LONG_LINE = 400  # characters; longer lines are several paragraphs
PIECE_WORDS = 32  # words in a piece of a long line, on average
UNSPACED = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}]"
_ROW, _FOUND = "_row", -1  # the cell number under which recovered digests are counted


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is worked out once, however often the body names it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _piece_digests(line: Column) -> Column:
    """Digests of the pieces of a line, which end after every word whose hash meets a condition.

    The words alone decide where a piece ends, so an edit changes only the
    pieces that it touches. Scripts without spaces are cut into characters.
    """

    def cut(words: Column) -> Column:
        last = F.size(words)
        ends = F.filter(F.sequence(F.lit(1), last), lambda i: (i == last) | (F.pmod(F.xxhash64(F.element_at(words, i)), F.lit(PIECE_WORDS)) == 0))

        def pieces(ends: Column) -> Column:
            starts = F.concat(F.array(F.lit(0)), ends)
            return F.zip_with(F.slice(starts, F.lit(1), F.size(ends)), ends, lambda a, b: F.xxhash64(F.slice(words, a + 1, b - a)))

        return _let(ends, pieces)

    return _let(F.when(line.rlike(UNSPACED), F.split(line, "")).otherwise(F.split(line, " ")), cut)


def paragraph_digests(text: Column) -> Column:
    """Distinct digests of the lines of a text, long lines in pieces; a null text is one empty line."""

    def of_line(line: Column) -> Column:
        return F.when(F.length(line) <= LONG_LINE, F.array(F.xxhash64(line))).otherwise(_piece_digests(line))

    return F.array_distinct(F.flatten(F.transform(F.split(F.coalesce(text, F.lit("")), "\n"), of_line)))


def _homes(digest: Column, third: Column, salt: int) -> list[Column]:
    """The cells of a digest, one in each third of a sketch."""
    return [F.pmod(F.xxhash64(digest, F.lit(salt + part)), third) + part * third for part in range(3)]


def _cell(at: Column, n: Column | int, digest: Column, once: Column | None = None) -> Column:
    """A change to a cell: ``n`` digests more, one of them ``digest``. Changes that agree in ``once`` count once."""
    once = F.lit(None).cast("long") if once is None else once
    n = n if isinstance(n, Column) else F.lit(n)
    return F.struct(at.cast("long").alias("at"), once.alias("once"), n.cast("long").alias("n"), digest.alias("digest"), F.xxhash64(digest).alias("mark"))


def _add_up(changes: DataFrame, keys: list[str]) -> DataFrame:
    """The cells that hold something after all changes: (keys, at, n, digest, mark)."""
    sums = [f(c).alias(c) for f, c in zip([F.sum, F.bit_xor, F.bit_xor], ["n", "digest", "mark"], strict=True)]
    return changes.groupBy(*keys, "at").agg(*sums).where("n <> 0 OR digest <> 0")


def _peel(cells: DataFrame, keys: list[str], salt: int) -> DataFrame:
    """One round: take every digest that stands alone in a cell out of its three cells, and count it as found."""
    alone = (F.col("at") != _FOUND) & (F.abs("n") == 1) & (F.xxhash64("digest") == F.col("mark"))
    digest = F.col("digest")
    taken = [_cell(home, -F.col("n"), digest, digest) for home in _homes(digest, F.col("third"), salt)]
    nothing = F.struct(F.lit(_FOUND).cast("long").alias("at"), digest.alias("once"), F.lit(1).cast("long").alias("n"), F.lit(0).cast("long").alias("digest"), F.lit(0).cast("long").alias("mark"))
    same = F.struct("at", F.lit(None).cast("long").alias("once"), "n", "digest", "mark")
    changes = cells.select(*keys, F.inline(F.when(alone, F.array(same, *taken, nothing)).otherwise(F.array(same))))
    # A digest may stand alone in several of its cells; it is taken out once.
    each = changes.groupBy(*keys, "at", "once").agg(*[F.first(c).alias(c) for c in ("n", "digest", "mark")])
    return _add_up(each, keys)


def _differences(sets: DataFrame, attempt: int) -> DataFrame:
    """(_row, version, differ) for ``sets`` (_row, version, a, b): how many digests differ, null if peeling got stuck."""
    keys, salt = [_ROW, "version", "third"], 3 * attempt
    third = (F.size("a") + F.size("b")) * (CELLS_A_PARAGRAPH << attempt) + LEAST_CELLS

    def signed(side: str, sign: int) -> Column:
        return F.transform(side, lambda d: F.struct(F.lit(sign).alias("sign"), d.alias("d")))

    digests = sets.select(_ROW, "version", third.cast("long").alias("third"), F.inline(F.concat(signed("a", 1), signed("b", -1))))
    changes = digests.select(*keys, F.inline(F.array(*[_cell(home, F.col("sign"), F.col("d")) for home in _homes(F.col("d"), F.col("third"), salt)])))
    cells = reduce(lambda left, _: _peel(left, keys, salt), range(PEEL_ROUNDS), _add_up(changes, keys))
    found = F.coalesce(F.max(F.when(F.col("at") == _FOUND, F.col("n"))), F.lit(0))
    return cells.groupBy(_ROW, "version").agg(F.when(F.bool_and(F.col("at") == _FOUND), found).alias("differ"))


def _sketches(sets: DataFrame) -> DataFrame:
    """(_row, version, fingerprint): the small sketch of each set of digests ``b``, as text."""
    third = F.lit(FINGERPRINT_CELLS // 3)
    digests = sets.select(_ROW, "version", F.explode("b").alias("d"))
    changes = digests.select(_ROW, "version", F.inline(F.array(*[_cell(home, 1, F.col("d")) for home in _homes(F.col("d"), third, 0)])))
    cells = _add_up(changes, [_ROW, "version"])
    written = F.concat_ws(".", "at", F.hex("n"), F.hex("digest"), F.hex("mark"))
    ordered = F.array_sort(F.collect_list(F.struct("at", written.alias("cell"))))
    return cells.groupBy(_ROW, "version").agg(F.array_join(ordered["cell"], "-").alias("fingerprint"))


def compare_versions(versions: DataFrame, first: str, others: list[str]) -> DataFrame:
    """Fingerprint the text columns ``first`` and ``others``, and compare ``first`` with each of the others.

    Returns the other columns of ``versions``, and for each text column c
    fingerprint_c, which is equal for equal texts, and (but for ``first``)
    near_c: the paragraphs that both texts have as a share of all that either
    has, 0 to 1. A null text counts as one empty paragraph. Texts are read
    once; what follows works on their digests, a few hundred bytes a row.
    """
    names = [first, *others]
    digests = {f"_digests_{c}": paragraph_digests(F.col(c)) for c in names}
    # Stored, so that the numbers that tie a row's cells together never change.
    rows = checkpoint(versions.withColumns(digests).drop(*names).withColumn(_ROW, F.monotonically_increasing_id()))
    sets = [F.struct(F.lit(i).alias("version"), F.col(f"_digests_{first}").alias("a"), F.col(f"_digests_{c}").alias("b")) for i, c in enumerate(names)]
    pairs = rows.repartition(1 + rows.count() // PARTITION_ROWS, _ROW).select(_ROW, F.inline(F.array(*sets)))

    found = _sketches(pairs).withColumn("differ", F.lit(None).cast("long"))
    left, attempt = pairs.where(F.col("version") > 0), 0
    while True:
        result = checkpoint(_differences(left, attempt))
        found = found.unionByName(result.where("differ IS NOT NULL"), allowMissingColumns=True)
        stuck = result.where("differ IS NULL").select(_ROW, "version")
        if stuck.isEmpty():
            break
        left, attempt = left.join(stuck, [_ROW, "version"], "left_semi"), attempt + 1

    def of(column: str, name: str) -> Column:
        return F.max(F.when(F.col("version") == names.index(name), F.col(column)))

    wide = found.groupBy(_ROW).agg(*[of("fingerprint", c).alias(f"fingerprint_{c}") for c in names], *[of("differ", c).alias(f"_differ_{c}") for c in others])

    def near(c: str) -> Column:
        total = F.size(f"_digests_{first}") + F.size(f"_digests_{c}")
        differ = F.coalesce(F.col(f"_differ_{c}"), F.lit(0))  # of equal sets no cell is left
        return (total - differ) / (total + differ)

    return rows.join(wide, _ROW).withColumns({f"near_{c}": near(c) for c in others}).drop(_ROW, *digests, *[f"_differ_{c}" for c in others])
