"""Column expressions for parsing CSV records into fields."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Contents of a quoted field. Possessive quantifiers prevent backtracking, so long fields match in linear time.
QUOTED_TEXT = r'(?:[^"]++|"")*+'
_FIELD_AFTER_COMMA = rf',((?:"{QUOTED_TEXT}"?)?+[^,]*+)'
_QUOTED_FIELD = rf'(?s)\A"({QUOTED_TEXT})"?(.*)'


def _unquote(field: Column) -> Column:
    unescaped = F.replace(
        F.regexp_extract(field, _QUOTED_FIELD, 1), F.lit('""'), F.lit('"')
    )
    suffix = F.regexp_extract(field, _QUOTED_FIELD, 2)
    return F.when(field.startswith('"'), F.concat(unescaped, suffix)).otherwise(field)


def csv_fields(record: Column) -> Column:
    """Split a CSV record into an array of strings.

    Quoted fields may contain commas, line breaks and doubled quotes. An unclosed quote consumes the rest of the record.
    ``from_csv`` is unsuitable here because it returns null for both empty fields and fields lost to truncation.
    """
    fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(_FIELD_AFTER_COMMA), 1
    )
    return F.transform(fields, _unquote)


def is_well_formed(record: Column) -> Column:
    """Check whether every quote in a record opens a field, closes it, or is escaped by doubling inside it."""
    field_pattern = rf'(?:"{QUOTED_TEXT}"|[^,"]*+)'
    return record.rlike(rf"\A{field_pattern}(?:,{field_pattern})*+\z")


def evaluate_once(expr: Column) -> Column:
    """Evaluate an expensive expression once per row by stopping the optimizer from inlining it into later filters."""
    return F.explode(F.array(expr))
