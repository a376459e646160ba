"""Catalogue names that are probably misspellings of one another."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

NAMES = ("designation", "categorie", "fournisseur")


@F.pandas_udf(StringType())
def compared_form(names: pd.Series) -> pd.Series:
    """Names without accents, case and runs of white space."""
    def form(name: str) -> str:
        letters = "".join(c for c in unicodedata.normalize("NFD", name) if not unicodedata.category(c).startswith("M"))
        return re.sub(r"\s+", " ", letters.lower())

    return names.map(form)


def _close_forms(forms: DataFrame) -> DataFrame:
    """(colonne, forme, autre) in both directions for forms one edit apart that have the same digits.

    Two forms one edit apart become equal once the right character, or none, is left out of each.
    So every form is listed under what remains of it without each of its characters, and only forms
    listed together are compared.  Digits are never left out, so numbered names do not meet.
    """
    parts = forms.select("colonne", "forme", F.explode(F.expr("""
        transform(sequence(0, length(forme)), i -> struct(
            i as place, if(i = 0, '', substring(forme, i, 1)) as lettre, concat(left(forme, i - 1), substring(forme, i + 1)) as reste))
        """)).alias("p")).select("colonne", "forme", "p.*").where("lettre not rlike '[0-9]'")
    others = parts.select("colonne", "reste", F.col("forme").alias("autre"), F.col("place").alias("la"), F.col("lettre").alias("celle"))
    inserted, replaced = "place = 0 or la = 0", "place = la"
    swapped = "abs(place - la) = 1 and lettre = celle"
    return (parts.join(others, ["colonne", "reste"]).where(f"forme <> autre and ({inserted} or {replaced} or {swapped})")
            .select("colonne", "forme", "autre").distinct())


def similar_catalogue_names(produits: DataFrame) -> DataFrame:
    """Pairs of names in one column of the catalogue that are equal or one edit apart when compared.

    Comparison ignores accents, case and runs of white space.  An edit inserts, removes or
    replaces a character or swaps two neighbours; names with different digits are no pair.
    Returns colonne, valeur_a < valeur_b, ecart (0 or 1), and the number of products with each.
    """
    values = (produits.select(F.explode(F.array(*[F.struct(F.lit(c).alias("colonne"), F.col(c).alias("valeur")) for c in NAMES])).alias("v"))
              .select("v.*").where("valeur is not null").groupBy("colonne", "valeur").agg(F.count("*").alias("produits"))
              .withColumn("forme", compared_form("valeur")))
    forms = values.select("colonne", "forme").distinct()
    pairs = _close_forms(forms).union(forms.select("colonne", "forme", F.col("forme").alias("autre")))
    a = values.select("colonne", "forme", F.col("valeur").alias("valeur_a"), F.col("produits").alias("produits_a"))
    b = values.select("colonne", F.col("forme").alias("autre"), F.col("valeur").alias("valeur_b"), F.col("produits").alias("produits_b"))
    return (pairs.join(a, ["colonne", "forme"]).join(b, ["colonne", "autre"]).where("valeur_a < valeur_b")
            .select("colonne", "valeur_a", "valeur_b", F.when(F.col("forme") == F.col("autre"), 0).otherwise(1).alias("ecart"), "produits_a", "produits_b"))
