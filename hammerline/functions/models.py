"""Model families: map (make, raw model) to a family by ordered token rules."""

from __future__ import annotations

import re
from typing import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from hammerline.functions.text import collapse_ws, fold

# The model-family rules, in priority order: (make, token). The first rule whose
# make equals the folded make and whose token appears in the model wins, and
# the token itself is the family.
MODEL_RULES: tuple[tuple[str, str], ...] = (
    ("BMW", "M3"),
    ("Porsche", "911"),
    ("Porsche", "Boxster"),
    ("Alfa Romeo", "Spider"),
    ("Honda", "S2000"),
    ("Ferrari", "360"),
    ("Mercedes-Benz", "E-Class"),
    ("Mazda", "Miata"),
    ("Mazda", "RX-7"),
    ("Toyota", "Supra"),
    ("Aston Martin", "Vantage"),
    ("Chevrolet", "Corvette"),
    ("Ford", "Mustang"),
    ("Porsche", "Cayman"),
    ("Cadillac", "CT5"),
    ("Audi", "R8"),
    ("Dodge", "Viper"),
    ("Acura", "NSX"),
)


def _fold_py(s: str) -> str:
    return " ".join(s.lower().split())


def model_family(make: Column, model_raw: Column, rules: Sequence[tuple[str, str]] = MODEL_RULES) -> Column:
    """Family of a listing, or NULL when no rule fires or the model is blank.

    The rules compile to one CASE expression (a literal per rule), which is
    evaluated inside generated code with no join or Python.
    """
    fmake = fold(make)
    model = collapse_ws(model_raw)
    expr = None
    for rule_make, token in rules:
        pattern = rf"(?iu)(?<![A-Za-z0-9]){re.escape(token)}(?![A-Za-z0-9])"
        cond = (fmake == F.lit(_fold_py(rule_make))) & model.rlike(pattern)
        expr = F.when(cond, F.lit(token)) if expr is None else expr.when(cond, F.lit(token))
    blank = model_raw.isNull() | (model == "")
    return F.when(blank, F.lit(None).cast("string")).otherwise(expr)
