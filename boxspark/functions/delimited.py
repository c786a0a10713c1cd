"""Parsing of semicolon-delimited lines whose schema varies between files."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUOTED_FIELD_PATTERN = r'"((?:[^"]++|"")*+)"?'


def split_fields(line: Column) -> Column:
    """Split a line into fields. Double-quoted fields may contain delimiters and doubled quotes."""

    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            F.regexp_extract(field, _QUOTED_FIELD_PATTERN, 1), F.lit('""'), F.lit('"')
        )
        suffix = F.regexp_replace(field, rf"\A{_QUOTED_FIELD_PATTERN}", "")
        return F.when(field.startswith('"'), F.concat(unescaped, suffix)).otherwise(
            field
        )

    fields = F.regexp_extract_all(
        F.concat(F.lit(";"), line), F.lit(f";((?:{_QUOTED_FIELD_PATTERN})?[^;]*)"), 1
    )
    return F.when(line.contains('"'), F.transform(fields, unquote)).otherwise(
        F.split(line, ";")
    )
