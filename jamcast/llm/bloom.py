"""Size-bounded Bloom filters for pruning non-matching rows before a join.

Each 64-bit hash sets three bits in one cell. A saturated filter only passes more false positives
to the join, so filter size never affects results.
"""

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jamcast.parallel import pickle_module_by_value

pickle_module_by_value(__name__)

# Maximum number of 64-bit cells per filter (16 MB).
MAX_CELLS = 1 << 21

_BIT_SHIFTS = 46, 52, 58


def _bit_mask(hash_expr: str) -> Column:
    return F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({hash_expr}, {shift}) & 63))"
            for shift in _BIT_SHIFTS
        )
    )


def _build_filter_cells(
    members: DataFrame, hash_expr: str, bits_per_member: int
) -> tuple[DataFrame, int]:
    n_cells = min(
        MAX_CELLS, 1 << (members.count() * bits_per_member // 64).bit_length()
    )
    by_cell = members.groupBy(F.expr(f"pmod({hash_expr}, {n_cells}) AS cell"))
    return by_cell.agg(F.bit_or(_bit_mask(hash_expr)).alias("cell_bits")), n_cells


def split_by_bloom_filter(
    df: DataFrame, members: DataFrame, hash_expr: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible matches and definite non-matches of ``members`` on the SQL expression ``hash_expr``."""
    cells, n_cells = _build_filter_cells(members, hash_expr, bits_per_member=16)
    probed = df.withColumn("cell", F.expr(f"pmod({hash_expr}, {n_cells})")).join(
        F.broadcast(cells), "cell", "left"
    )
    may_match = (
        F.col("cell_bits")
        .bitwiseAND(_bit_mask(hash_expr))
        .eqNullSafe(_bit_mask(hash_expr))
    )
    return probed.where(may_match).select(*df.columns), probed.where(~may_match).select(
        *df.columns
    )


def broadcast_bloom_filter(members: DataFrame, hash_expr: str) -> Broadcast:
    """Build a filter from the SQL expression ``hash_expr`` over ``members`` and broadcast it for :func:`might_contain`."""
    populated_cells, n_cells = _build_filter_cells(
        members, hash_expr, bits_per_member=128
    )
    arrow_table = populated_cells.toArrow()
    cells = np.zeros(n_cells, np.int64)
    cells[arrow_table["cell"].to_numpy()] = arrow_table["cell_bits"].to_numpy()
    return members.sparkSession.sparkContext.broadcast(cells)


def might_contain(hashes: np.ndarray, cells: np.ndarray) -> np.ndarray:
    """Return whether each signed 64-bit hash might be in the filter."""
    cell_bits = cells[hashes & (len(cells) - 1)]
    all_bits_set = 1
    for shift in _BIT_SHIFTS:
        all_bits_set = all_bits_set & (cell_bits >> ((hashes >> shift) & 63))
    return all_bits_set.astype(bool)
