"""A set of 64-bit keys as a bit filter of fixed size, to look up keys inside tasks.

Each key sets the bit that its leading bits name. A key without a bit isn't in the set;
one with a bit may be, which a later join decides.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bit_filter(keys: DataFrame, bits: int) -> np.ndarray:
    """A filter of ``2 ** bits`` bits for ``keys.key``, as 64-bit blocks.

    Spark sets the bits; its driver gets the blocks in use, whose number ``bits`` bounds.
    """
    place = f"shiftrightunsigned(key, {64 - bits})"
    blocks = (keys.select(F.expr(f"shiftright({place}, 6)").alias("block"),
                          F.expr(f"shiftleft(1L, cast({place} & 63 as int))").alias("set"))
              .groupBy("block").agg(F.bit_or("set").alias("set")).toArrow())
    found = np.zeros(1 << bits - 6, np.uint64)
    found[blocks["block"].to_numpy()] = blocks["set"].to_numpy().view(np.uint64)
    return found


def in_filter(found: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """The positions of the unsigned ``keys`` whose bit is set."""
    bits = len(found).bit_length() - 1 + 6
    place = keys >> np.uint64(64 - bits)
    return np.nonzero(found[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1))[0]
