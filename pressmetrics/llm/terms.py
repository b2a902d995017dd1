"""Terms of whole texts, cut at gaps given as a pattern, with Arrow's string kernels."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def split_terms(texts: pa.Array, gaps: str) -> tuple[pa.Array, np.ndarray]:
    """All terms of all texts in order, and the row number of each.

    A term is a maximal run without a match of ``gaps``.  Only A-Z are lower-cased.  A null
    text has no terms.
    """
    found = pc.split_pattern_regex(pc.ascii_lower(texts.fill_null("").cast(pa.large_string())), gaps)
    terms = found.flatten()
    rows = np.repeat(np.arange(len(found)), np.diff(found.offsets.to_numpy()))
    real = pc.not_equal(terms, "")  # a text that starts or ends with a gap has empty ends
    return terms.filter(real), rows[real.to_numpy(zero_copy_only=False)]
