"""Name normalisation and the hash keys of the star schema.

Names are compared after full Unicode lower-casing in the root locale and
removal of leading and trailing U+0020 spaces.  Spark's ``lower`` follows the
JVM's root-locale rules (final sigma, dotted capital I becomes ``i`` plus
U+0307) and ``trim`` strips only U+0020, so tabs, no-break spaces, inner
spaces and the Unicode normal form stay significant.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Joins a title and its artist before hashing; a NULL part is left out with
# its separator.
KEY_SEPARATOR = "::"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def norm(c: Column | str) -> Column:
    """Lower-cased name with outer spaces removed; NULL stays NULL."""
    return F.trim(F.lower(_col(c)))


def artist_id(name: Column | str) -> Column:
    """Lower-case hex SHA-256 of the normalised artist name; NULL for NULL."""
    return F.sha2(norm(name), 256)


def item_key(title: Column | str, artist: Column | str) -> Column:
    """Key of a track or album: SHA-256 of ``norm(title)::norm(artist)``.

    ``concat_ws`` skips NULL parts, so the key is never NULL: a NULL title
    gives the artist's id and two NULLs hash the empty string."""
    return F.sha2(joined_names(title, artist), 256)


def joined_names(title: Column | str, artist: Column | str) -> Column:
    """The text that an item key is the hash of."""
    return F.concat_ws(KEY_SEPARATOR, norm(title), norm(artist))


def cut_chars(c: Column | str, n: int) -> Column:
    """The first ``n`` characters (code points) of a string."""
    return F.substring(_col(c), 1, n)


def short_label(c: Column | str, n: int, suffix: str = "...") -> Column:
    """The string itself when it has at most ``n`` characters, otherwise its
    first ``n`` characters followed by ``suffix``."""
    c = _col(c)
    return F.when(F.length(c) > n, F.concat(F.substring(c, 1, n), F.lit(suffix))).otherwise(c)
