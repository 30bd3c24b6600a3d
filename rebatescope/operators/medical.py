"""Physician-administered drug claims: procedure-code units converted to NDC units."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rebatescope.operators.common import in_force, keep_first


def convert_medical_units(medical: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Resolves each medical claim's NDC through the HCPCS crosswalk in force and converts its units.

    Status: NO_CROSSWALK (no row in force for the code), NDC_MISMATCH (the
    claim's NDC is not mapped to the code), AMBIGUOUS (no claim NDC, several
    mapped), MISSING_NDC (no claim NDC, resolved to the only one), else OK.
    """
    m = keep_first(medical, ["med_claim_id"], ["service_date", "hcpcs"]).withColumn("_code", F.upper(F.trim("hcpcs")))
    x = crosswalk.select(F.upper(F.trim("hcpcs")).alias("_x_code"), F.col("ndc11").alias("_x_ndc"),
                         F.col("ndc_units_per_unit").alias("_x_units"), F.col("effective_date_start").alias("_x_s"),
                         F.col("effective_date_end").alias("_x_e"))
    j = m.join(x, (F.col("_code") == F.col("_x_code")) & in_force("_x_s", "_x_e", "service_date"), "left")
    own = F.col("_x_ndc") == F.col("ndc11")
    agg = j.groupBy("med_claim_id").agg(
        F.first("hcpcs").alias("hcpcs"), F.first("ndc11").alias("ndc11"), F.first("units_billed").alias("units_billed"),
        F.count_distinct("_x_ndc").alias("_n"),
        F.max_by(F.when(own, F.struct("_x_ndc", "_x_units")), F.when(own, F.col("_x_s"))).alias("_own"),
        F.max_by(F.struct("_x_ndc", "_x_units"), "_x_s").alias("_any"))
    has_ndc = F.col("ndc11").isNotNull()
    chosen = F.when(has_ndc, F.col("_own")).when(F.col("_n") == 1, F.col("_any"))
    status = (F.when(F.col("_n") == 0, "NO_CROSSWALK").when(has_ndc & F.col("_own").isNull(), "NDC_MISMATCH")
               .when(~has_ndc & (F.col("_n") > 1), "AMBIGUOUS").when(~has_ndc, "MISSING_NDC").otherwise("OK"))
    out = agg.withColumn("_c", chosen)
    return out.select("med_claim_id", "hcpcs", F.col("_c._x_ndc").alias("ndc11_resolved"),
                      F.col("_c._x_units").alias("units_per_unit"),
                      (F.col("units_billed") * F.col("_c._x_units")).alias("ndc_units"), status.alias("status"))
