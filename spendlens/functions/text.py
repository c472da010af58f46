"""String clean-up expressions for campaign names and channels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space that exports put around values: ASCII white space and the no-break space.
SPACES = " \t\n\x0b\f\r\xa0"
CHANNELS = ("Search", "Display", "Social", "Video")


def normalize_name(name: Column | str) -> Column:
    """Delete commas and full stops; turn every space and hyphen-minus into one underscore.

    Case, other punctuation (``&``, ``|``, other dashes) and non-ASCII letters are kept and runs are
    not collapsed, so ``A - B`` becomes ``A___B``. NULL stays NULL. Applying it twice changes
    nothing more. ``translate`` maps space and ``-`` to ``_`` and drops ``,`` and ``.``, which have
    no counterpart in the replacement string.
    """
    col = F.col(name) if isinstance(name, str) else name
    return F.translate(col, " -,.", "__")


def normalize_channel(channel: Column | str) -> Column:
    """Channel as a grouping key: surrounding white space removed, lower case, empty as NULL."""
    col = F.col(channel) if isinstance(channel, str) else channel
    cleaned = F.lower(F.btrim(col, F.lit(SPACES)))
    return F.when(cleaned != "", cleaned)


def uniform_channel(channel: Column | str) -> Column:
    """Channel for display: known ones in their usual spelling, others trimmed, empty as NULL."""
    col = F.col(channel) if isinstance(channel, str) else channel
    trimmed = F.btrim(col, F.lit(SPACES))
    known = [F.when(F.lower(trimmed) == name.lower(), name) for name in CHANNELS]
    return F.coalesce(*known, F.when(trimmed != "", trimmed))
