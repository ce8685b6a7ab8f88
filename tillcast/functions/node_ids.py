"""Readable node ids: key texts escaped and joined by '/'.

'%' becomes '%25' and then '/' becomes '%2F' in each key text, so that ids split back
into their keys exactly, whatever characters the keys hold.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SEPARATOR = "/"


def escape_key(col: Column) -> Column:
    text = col.cast("string")
    return F.replace(F.replace(text, F.lit("%"), F.lit("%25")), F.lit("/"), F.lit("%2F"))


def unescape_key(col: Column) -> Column:
    return F.replace(F.replace(col, F.lit("%2F"), F.lit("/")), F.lit("%25"), F.lit("%"))


def node_id(keys: list[Column]) -> Column:
    """Join escaped key texts with '/'. A null key fails the job rather than colliding."""
    guarded = [F.when(k.isNull(), F.raise_error(F.lit("a hierarchy key is null"))).otherwise(escape_key(k))
               for k in keys]
    return F.concat_ws(SEPARATOR, *guarded)


def id_parts(unique_id: Column | str) -> Column:
    col = F.col(unique_id) if isinstance(unique_id, str) else unique_id
    return F.split(col, SEPARATOR, -1)


def escape_text_py(text: str) -> str:
    """The same escaping in plain Python, for small driver-side values such as labels."""
    return text.replace("%", "%25").replace("/", "%2F")
