"""Code books that put the three cohorts into one vocabulary.

Each mapping is stated once, in natural order, as plain literals.  Lookups use
``try_element_at`` over a literal map, so an unmapped or NULL value gives NULL
without failing under ANSI mode.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from rnacohort.functions.columns import _col

# Brain region names (trimmed, lower case) to the short tissue codes used in outputs.
TISSUE_CODES = {
    "dorsolateral prefrontal cortex": "DLPFC",
    "posterior cingulate cortex": "PCC",
    "head of caudate nucleus": "ACC",
    "temporal cortex": "TCX",
    "cerebellum": "CBE",
    "frontal pole": "FP",
    "superior temporal gyrus": "STG",
    "inferior frontal gyrus": "IFG",
    "parahippocampal gyrus": "PHG",
}

# Brodmann area of an MSBB specimen to its region code.
BRODMANN_CODES = {22: "STG", 10: "FP", 44: "IFG", 36: "PHG"}

# MAYO clinical diagnosis words to short codes; other words are kept.
MAYO_DIAGNOSIS_CODES = {
    "Alzheimer Disease": "AD",
    "control": "CT",
    "progressive supranuclear palsy": "PSP",
    "pathological aging": "PATH_AGE",
}

# MSBB CERAD scale to the ROSMAP scale; unknown codes become NULL, never 0.
CERAD_MSBB_TO_ROSMAP = {1: 4, 2: 1, 3: 2, 4: 3}

# MSBB race letters to the numeric race code book.
MSBB_RACE_CODES = {"W": "1", "B": "2", "A": "6", "U": "9", "H": "9"}

# ROSMAP msex to sex labels.
ROSMAP_SEX = {0: "female", 1: "male"}

# APOE genotype codes to the number of e4 alleles.
APOE4_DOSAGE = {44: 2, 24: 1, 34: 1, 22: 0, 23: 0, 33: 0}

# Summary rows the aligner appends to every count file.
SUMMARY_FEATURES = ("N_unmapped", "N_multimapping", "N_noFeature", "N_ambiguous")


def literal_map(mapping: Mapping) -> Column:
    items = []
    for key, value in mapping.items():
        items.extend([F.lit(key), F.lit(value)])
    return F.create_map(*items)


def recode_strict(c: Column | str, mapping: Mapping) -> Column:
    """Look a value up; unmapped and NULL values give NULL."""
    return F.try_element_at(literal_map(mapping), _col(c))


def recode_partial(c: Column | str, mapping: Mapping, otherwise: Column | str | None = None) -> Column:
    """Look a value up; unmapped values keep ``otherwise`` (the input by default)."""
    fallback = _col(c) if otherwise is None else _col(otherwise)
    return F.coalesce(recode_strict(c, mapping), fallback)


def tissue_code(c: Column | str = "tissue") -> Column:
    """Short tissue code from a raw region name, ignoring case and surrounding spaces."""
    return recode_strict(F.lower(F.trim(_col(c))), TISSUE_CODES)


def recode_cerad(c: Column | str = "cerad") -> Column:
    return recode_strict(c, CERAD_MSBB_TO_ROSMAP)


def msbb_race(c: Column | str = "race") -> Column:
    return recode_strict(c, MSBB_RACE_CODES)


def msbb_spanish(c: Column | str = "race") -> Column:
    """1 for Hispanic (race letter H), else 2, including a missing race."""
    return F.when(_col(c) == "H", F.lit(1)).otherwise(F.lit(2))


def mayo_race(c: Column | str = "race") -> Column:
    """``White`` -> ``1``, missing -> ``9``, anything else kept."""
    c = _col(c)
    return F.when(c.isNull(), F.lit("9")).when(c == "White", F.lit("1")).otherwise(c)


def apoe4_dosage(c: Column | str = "apoe_genotype", strict: bool = True) -> Column:
    """e4 allele count from a genotype code.

    Known codes map through ``APOE4_DOSAGE``; NULL stays NULL.  Unknown codes
    give NULL when ``strict``; otherwise the code is read as text and a
    ``44`` substring gives 2, a ``4`` gives 1 and anything else 0.
    """
    c = _col(c)
    known = recode_strict(c, APOE4_DOSAGE)
    if strict:
        return known
    text = c.cast("string")
    loose = (F.when(text.contains("44"), F.lit(2))
             .when(text.contains("4"), F.lit(1))
             .otherwise(F.lit(0)))
    return F.when(c.isNull(), F.lit(None).cast("int")).when(known.isNotNull(), known).otherwise(loose)


def derive_diagnosis(braak: Column | str, cerad: Column | str,
                     impaired: Column, unimpaired: Column) -> Column:
    """AD when Braak >= 4, CERAD <= 2 and impaired; CT when Braak <= 3, CERAD >= 3 and
    unimpaired; otherwise OTHER, which includes any missing input."""
    b, c = _col(braak), _col(cerad)
    return (F.when((b >= 4) & (c <= 2) & impaired, F.lit("AD"))
            .when((b <= 3) & (c >= 3) & unimpaired, F.lit("CT"))
            .otherwise(F.lit("OTHER")))


def rosmap_diagnosis(braak="braak", cerad="cerad", cogdx="cogdx") -> Column:
    g = _col(cogdx)
    return derive_diagnosis(braak, cerad, g == 4, g == 1)


def msbb_diagnosis(braak="braak", ceradsc="ceradsc", cdr="cdr") -> Column:
    r = _col(cdr)
    return derive_diagnosis(braak, ceradsc, r >= 1, r <= 0.5)


def rosmap_sex(c: Column | str = "msex") -> Column:
    return recode_strict(c, ROSMAP_SEX)


def sex_label(c: Column | str = "sex") -> Column:
    """``female`` / ``male`` ignoring case and spaces; anything else NULL."""
    t = F.lower(F.trim(_col(c)))
    return F.when(t.isin("female", "male"), t)


def mayo_diagnosis(c: Column | str = "diagnosis") -> Column:
    return recode_partial(c, MAYO_DIAGNOSIS_CODES)
