"""Labels of the deal and status code columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Deal type codes of the listing export: sale, rent, seasonal rental.
DEAL_LABELS = {1: "Venda", 2: "Aluguel", 3: "Temporada"}
# Listing status codes: active, inactive.
STATUS_LABELS = {1: "Ativo", 2: "Inativo"}

# Listing ids the export uses for test records; they are not real listings.
TEST_LISTING_IDS = (0, 1, 14, 15)


def label_of(code: Column, labels: dict[int, str]) -> Column:
    """The label of a code, or null when the code has no label (or is null)."""
    expr = None
    for value, label in labels.items():
        expr = F.when(code == value, F.lit(label)) if expr is None else expr.when(code == value, F.lit(label))
    return expr


def decode_code(code: Column, labels: dict[int, str]) -> Column:
    """A code as text: its label when it has one, otherwise its decimal digits; null stays null."""
    return F.coalesce(label_of(code, labels), code.cast("string"))
