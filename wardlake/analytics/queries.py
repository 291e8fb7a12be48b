"""Named dashboard and report queries over a data directory."""

from pyspark.sql import DataFrame, SparkSession

from wardlake.analytics import billing, dashboards, flows, sketches, stays
from wardlake.history.inputs import patient_history
from wardlake.lake import Lake
from wardlake.silver.inputs import clean_admissions, raw_admissions, valid_admissions
from wardlake.sources.scratch import materialize

_DATE_COLUMNS = ("admission_date", "discharge_date")


def dashboard_billing_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of admissions, patients and billing by year, condition, insurer and type."""
    columns = ("name", "admission_date", "billing_amount", *dashboards.CUBE_CATEGORIES)
    return dashboards.billing_cube(clean_admissions(spark, data_dir, *columns))


def dashboard_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count monthly admissions per condition, with month-on-month and year-on-year change."""
    columns = ("medical_condition", "admission_date")
    return dashboards.monthly_trend(clean_admissions(spark, data_dir, *columns))


def top_hospitals_by_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten hospitals by admission count for each condition and year."""
    columns = ("medical_condition", "admission_date", "hospital")
    return dashboards.top_hospitals(clean_admissions(spark, data_dir, *columns))


def medication_result_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the distribution of test results across medications for each condition."""
    columns = ("medical_condition", "medication", "test_results")
    return dashboards.medication_result_shares(
        clean_admissions(spark, data_dir, *columns)
    )


def insurer_switch_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the patients who switch from one insurer to another each year."""
    return dashboards.insurer_switches(patient_history(spark, data_dir))


def length_of_stay_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute length of stay and billing per night by condition and admission type."""
    columns = ("medical_condition", "admission_type", "billing_amount", *_DATE_COLUMNS)
    return stays.length_of_stay(clean_admissions(spark, data_dir, *columns))


def hospital_readmission_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 30-day readmission rate for each hospital."""
    return stays.readmission_rates(
        clean_admissions(spark, data_dir, "name", "hospital", *_DATE_COLUMNS)
    )


def hospital_bed_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute occupied bed nights and peak occupancy per hospital and month."""
    return stays.bed_occupancy(
        clean_admissions(spark, data_dir, "hospital", *_DATE_COLUMNS)
    )


def patient_care_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each patient's overlapping stays and same-day transfers into care episodes."""
    columns = ("name", "hospital", "billing_amount", *_DATE_COLUMNS)
    return stays.care_episodes(clean_admissions(spark, data_dir, *columns))


def billing_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find high billing outliers within each condition and admission type."""
    bills = clean_admissions(
        spark, data_dir, "billing_amount", *billing.PEER_GROUP_COLUMNS
    )
    upper_fences = materialize(billing.compute_upper_fences(bills))
    return billing.find_outliers(valid_admissions(spark, data_dir), upper_fences)


def hospital_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each hospital's PageRank in the graph of patient flows between hospitals."""
    return flows.compute_hospital_page_rank(valid_admissions(spark, data_dir))


def approx_distinct_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store HyperLogLog sketches per insurer and month and estimate distinct patients from them."""
    admissions = clean_admissions(
        spark, data_dir, "name", "insurance_provider", "admission_date"
    )
    table = Lake.temporary(spark).patient_sketches
    table.overwrite(sketches.patient_sketches(admissions))
    return sketches.estimate_distinct_patients(table.read())


def approx_billing_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, p90 and p99 billing amount per condition and insurer."""
    columns = ("medical_condition", "insurance_provider", "billing_amount")
    return sketches.estimate_billing_quantiles(
        clean_admissions(spark, data_dir, *columns)
    )


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent names (such as placeholders), doctors and hospitals in the raw admissions."""
    return sketches.find_frequent_values(
        raw_admissions(spark, data_dir), ["name", "doctor", "hospital"]
    )
