"""Runnable reports and jobs over a folder of landed tables.

Each ``run_*`` function takes a session and the folder holding ``card_txn``,
``txn_csv_lines``, ``card_accounts`` and ``quality_rules`` (one Parquet dataset each) and
returns a DataFrame. Jobs that publish tables write them under the session's shared lake
folder and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardlake import layout
from cardlake.functions.columns import elapsed_day
from cardlake.operators import accounts, anomalies, cleaning, drift, histories, marts, model, profiling, quality, rule_history
from cardlake.plans import jobs
from cardlake.sources import exports
from cardlake.sources import tables as S

MODEL_COLUMNS = (*layout.PROFILE_FEATURES, "Class")


def _clean(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.clean_rows(S.card_txn(spark, source_dir))


def _clean_staged(spark: SparkSession, source_dir: str, job: str, columns: tuple[str, ...] = ("*",)) -> DataFrame:
    """Clean rows (the columns that the report uses) written once under the job's lake folder, for reports that use them more
    than once (bounds and rows, statistics and rows), so the cleaning shuffle runs once."""
    return S.write_parquet(_clean(spark, source_dir).select(*columns), f"{S.lake_dir(spark, source_dir, job)}/_clean_rows")


def _export_records(spark: SparkSession, source_dir: str, job: str) -> DataFrame:
    """The loadable records of the export files, parsed once and stored under the job's lake folder."""
    return S.write_parquet(exports.bronze_records(S.txn_csv_lines(spark, source_dir)), f"{S.lake_dir(spark, source_dir, job)}/_records")


def _gold(spark: SparkSession, source_dir: str, name: str, df: DataFrame) -> DataFrame:
    return S.write_parquet(df, f"{S.lake_dir(spark, source_dir, 'gold')}/{name}")


def _report_csv(spark: SparkSession, source_dir: str, name: str, df: DataFrame) -> DataFrame:
    return S.write_csv(df, f"{S.lake_dir(spark, source_dir, 'reports')}/{name}")


# Gold marts -------------------------------------------------------------------------------


def run_fraud_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gold: overall fraud count, rate, amount totals and means over the clean rows (written as a gold table)."""
    return _gold(spark, source_dir, "fraud_stats", marts.fraud_stats(_clean(spark, source_dir)))


def run_fraud_hourly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gold: the fraud measures per elapsed hour since capture start (written as a gold table)."""
    return _gold(spark, source_dir, "fraud_hourly", marts.fraud_hourly(_clean(spark, source_dir)))


def run_fraud_amount_buckets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gold: the fraud measures per amount band, in band order (written as a gold table)."""
    return _gold(spark, source_dir, "fraud_amount_buckets", marts.fraud_amount_buckets(_clean(spark, source_dir)))


def run_amount_dist(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gold: amount distribution over all clean rows with sketch percentiles (written as a gold table)."""
    return _gold(spark, source_dir, "amount_dist", marts.amount_dist(_clean(spark, source_dir)))


def run_amount_dist_by_class(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gold: amount distribution per label with sketch percentiles (written as a gold table)."""
    return _gold(spark, source_dir, "amount_dist_by_class", marts.amount_dist_by_class(_clean(spark, source_dir)))


def run_amount_dist_exact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Amount distribution over all clean rows with exact, never interpolated percentiles."""
    return marts.amount_dist_exact(_clean_staged(spark, source_dir, "amount_dist_exact", ("Amount", "Class")))


def run_amount_dist_by_class_exact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Amount distribution per label with exact percentiles."""
    return marts.amount_dist_by_class_exact(_clean_staged(spark, source_dir, "amount_dist_by_class_exact", ("Amount", "Class")))


def run_fraud_hour_bucket_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rate measures by elapsed hour and amount band with per-hour, per-band and overall subtotals."""
    return marts.fraud_hour_bucket_cube(_clean(spark, source_dir))


def run_segment_fraud_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rate measures per segment and country of each customer's current account."""
    current = accounts.current_accounts(S.card_accounts(spark, source_dir))
    return marts.segment_fraud_summary(_clean(spark, source_dir), current)


def run_approx_daily_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transactions and an approximate distinct-customer count per capture day."""
    return marts.approx_daily_customers(_clean(spark, source_dir))


def run_hourly_amount_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sketch median and 95th percentile of clean amounts per elapsed hour."""
    return marts.hourly_amount_percentiles(_clean(spark, source_dir))


def run_daily_amounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transactions, total and mean amount per capture day."""
    return marts.daily_amounts(_clean(spark, source_dir))


def run_daily_fraud_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fraud count and rate per capture day."""
    return marts.daily_fraud_rate(_clean(spark, source_dir))


def run_customer_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fraud measures per customer."""
    return marts.customer_summary(_clean(spark, source_dir))


def run_customer_daily_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transactions, amounts and frauds per customer and capture day."""
    return marts.customer_daily_summary(_clean(spark, source_dir))


def run_top_fraud_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 customers with the largest fraudulent amount."""
    return marts.top_fraud_customers(_clean(spark, source_dir))


def run_customer_bursts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers with five or more clean transactions in a sliding one-hour event window."""
    return marts.customer_bursts(_clean(spark, source_dir))


def run_hour_of_day_fraud(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rate measures and amounts per hour of the day, pooling capture days."""
    return marts.hour_of_day_fraud(_clean(spark, source_dir))


# Cleaning ---------------------------------------------------------------------------------


def run_drop_incomplete_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed rows with no NULL or NaN in any of the 33 data columns (lineage kept)."""
    return cleaning.complete_rows(S.card_txn(spark, source_dir))


def run_deduplicate_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per distinct data tuple of the complete landed rows."""
    return cleaning.distinct_records(cleaning.complete_rows(cleaning.data_columns(S.card_txn(spark, source_dir))))


def run_filter_valid_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Complete, distinct records with a non-negative amount and time and a 0/1 label."""
    txn = cleaning.data_columns(S.card_txn(spark, source_dir))
    return cleaning.distinct_records(cleaning.valid_rows(cleaning.complete_rows(txn)))


def run_cast_to_contract(spark: SparkSession, source_dir: str) -> DataFrame:
    """The valid records with silver types: Time truncated to int (the clean rows)."""
    return _clean(spark, source_dir)


def run_hour_index(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean rows with their elapsed hour since capture start."""
    from cardlake.functions import columns as C

    return _clean(spark, source_dir).withColumn("hour", C.elapsed_hour())


def run_amount_bucket(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean rows with their amount band label and band order."""
    from cardlake.functions import columns as C

    clean = _clean(spark, source_dir)
    return clean.withColumns({"amount_bucket": C.amount_band(), "bucket_order": C.amount_band_order()})


def run_row_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows of each landed table."""
    from pyspark.sql import functions as F

    parts = [
        S.read_table(spark, source_dir, name).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), "rows"
        )
        for name in ["card_txn", "txn_csv_lines", "card_accounts", "quality_rules"]
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def run_preview_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first 20 clean rows in (Time, txn_id, Amount) order, with every column as a tie-break."""
    from cardlake import layout

    order = ["Time", "txn_id", "Amount", *[c for c in layout.DATA_COLUMNS if c not in ("Time", "txn_id", "Amount")]]
    return profiling.preview_rows(_clean(spark, source_dir), 20, order)



def run_quantile_bounds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sketch 1st and 99th percentiles of clean amounts: the trimming bounds."""
    return cleaning.amount_bounds(_clean(spark, source_dir), cleaning.layout.FINE_ACCURACY)


def run_quantile_bounds_exact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact 1st and 99th percentiles of clean amounts."""
    return cleaning.amount_bounds_exact(_clean(spark, source_dir))


def run_trim_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean rows inside sketch 1st/99th percentile bounds of the amount."""
    return cleaning.trim_outliers(_clean_staged(spark, source_dir, "trim_outliers"))


def run_trim_outliers_exact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean rows inside the exact 1st/99th percentiles of the amount."""
    return cleaning.trim_outliers_exact(_clean_staged(spark, source_dir, "trim_outliers_exact"))


def run_normalize_amount(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean rows with standard-score and min-max scaled amounts."""
    return cleaning.normalize_amount(_clean_staged(spark, source_dir, "normalize_amount"))


def run_cleaning_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows left after each step of the silver cleaning job."""
    stage = f"{S.lake_dir(spark, source_dir, 'cleaning_funnel')}/_distinct_rows"
    return cleaning.cleaning_funnel(S.card_txn(spark, source_dir), stage_dir=stage)


# Quality ----------------------------------------------------------------------------------


def run_dq_null_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL count of every landed column."""
    return quality.null_report(S.card_txn(spark, source_dir))


def run_dq_nonfinite_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL, NaN and infinite counts of every landed double column."""
    return quality.nonfinite_report(S.card_txn(spark, source_dir))


def run_dq_duplicate_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total, distinct and surplus landed records (written as a CSV report)."""
    report = quality.duplicate_summary(S.card_txn(spark, source_dir))
    return _report_csv(spark, source_dir, "duplicate_report", report)


def run_dq_duplicate_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each landed record present more than once, with its number of copies."""
    return quality.duplicate_rows(S.card_txn(spark, source_dir))


def run_dq_range_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed rows with a negative amount and with a negative time (written as a CSV report)."""
    return _report_csv(spark, source_dir, "range_report", quality.range_report(S.card_txn(spark, source_dir)))


def run_dq_schema_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed column types against the silver types (written as a CSV report)."""
    report = quality.schema_report(spark, S.card_txn(spark, source_dir).schema)
    return _report_csv(spark, source_dir, "schema_report", report)


def run_dq_invalid_class(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed rows whose label is neither 0 nor 1 (written as a CSV report)."""
    report = quality.invalid_class(S.card_txn(spark, source_dir))
    return _report_csv(spark, source_dir, "invalid_class_report", report)


def run_dq_outlier_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed amounts outside coarse sketch 1st/99th percentile bounds (written as a CSV report)."""
    report = quality.outlier_report(S.card_txn(spark, source_dir))
    return _report_csv(spark, source_dir, "outlier_report", report)


def run_dq_outlier_report_exact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed amounts outside the exact 1st/99th percentiles, with the bounds."""
    return quality.outlier_report_exact(S.card_txn(spark, source_dir))


def run_dq_nonpositive_amount(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed rows with a zero or negative amount."""
    return quality.nonpositive_amount(S.card_txn(spark, source_dir))


def run_dq_business_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Violations and violation rate of every active rule in the rule table."""
    return quality.business_rules(S.card_txn(spark, source_dir), S.quality_rules(spark, source_dir))


def run_dq_rule_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Violations of each rule version by landing date, next to what the version before it would have reported."""
    return rule_history.rule_history(S.card_txn(spark, source_dir), S.read_table(spark, source_dir, "rule_changes"))


def run_dq_fraud_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Elapsed hours whose fraud count departs from the overall rate by more than three sigmas."""
    return quality.fraud_anomalies(_clean_staged(spark, source_dir, "dq_fraud_anomalies", ("Time", "Class")))


def run_dq_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every landed-data check as pass/fail/unknown, written as Parquet and JSON lines."""
    summary = quality.dq_summary(S.card_txn(spark, source_dir), S.quality_rules(spark, source_dir))
    out = S.lake_dir(spark, source_dir, "dq_summary")
    written = S.write_parquet(summary, f"{out}/parquet")
    S.write_json(written, f"{out}/json")
    return written


def run_dq_by_source_file(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per landing file: rows, incomplete, invalid and repeated rows."""
    return quality.by_source_file(S.card_txn(spark, source_dir))


def run_dq_cross_file_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Records delivered in more than one landing file, with the first file."""
    return quality.cross_file_duplicates(S.card_txn(spark, source_dir))


def run_dq_txn_id_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transaction ids landed with conflicting values, with the columns that differ."""
    return quality.txn_id_conflicts(S.card_txn(spark, source_dir))


def run_dq_late_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per landing file: rows landed more than six hours after their event time."""
    return quality.late_arrivals(S.card_txn(spark, source_dir))


def run_dq_orphan_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer ids with transactions but no account row."""
    return quality.orphan_customers(S.card_txn(spark, source_dir), S.card_accounts(spark, source_dir))


# Profiling --------------------------------------------------------------------------------


def run_profile_describe(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count, mean, deviation, minimum and maximum of every numeric landed column."""
    return profiling.describe(S.card_txn(spark, source_dir))


def run_profile_null_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL counts of all landed columns as one wide row."""
    return quality.null_counts_wide(S.card_txn(spark, source_dir))


def run_profile_amount_signs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Negative and zero landed amounts."""
    return profiling.amount_signs(S.card_txn(spark, source_dir))


def run_profile_time_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """Earliest and latest landed event time."""
    return profiling.time_range(S.card_txn(spark, source_dir))


def run_class_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed rows per label value, NULL included."""
    return profiling.class_counts(S.card_txn(spark, source_dir))


def run_class_shares(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each label value's share of the landed rows."""
    return profiling.class_shares(S.card_txn(spark, source_dir))


def run_profile_bucket_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rate measures per amount band on raw landed rows."""
    return profiling.bucket_rates(S.card_txn(spark, source_dir))


def run_profile_hourly_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rate measures per elapsed hour on raw landed rows."""
    return profiling.hourly_rates(S.card_txn(spark, source_dir))


def run_feature_correlations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pearson correlation of each feature with the label on raw landed rows."""
    return profiling.feature_correlations(S.card_txn(spark, source_dir))


def run_rank_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Features ranked by absolute correlation with the label."""
    return profiling.rank_features(profiling.feature_correlations(S.card_txn(spark, source_dir)))


def run_feature_stats_by_class(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean and deviation of each feature per label over clean rows."""
    return profiling.feature_stats_by_class(_clean(spark, source_dir))


def run_feature_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sketch 1st, 50th and 99th percentiles of each feature over clean rows."""
    return profiling.feature_percentiles(_clean(spark, source_dir))


# Model ------------------------------------------------------------------------------------


def run_fraud_logistic_weights(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weights of an L2-regularised logistic fraud model on standardised features."""
    return model.logistic_weights(_clean_staged(spark, source_dir, "fraud_logistic_weights", MODEL_COLUMNS))


def run_fraud_model_auc(spark: SparkSession, source_dir: str) -> DataFrame:
    """ROC AUC of that model's scores on the clean rows."""
    return model.model_auc(_clean_staged(spark, source_dir, "fraud_model_auc", MODEL_COLUMNS))


def run_fraud_model_backtest(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each capture day, how well the model fitted on all earlier days scores it."""
    rows = _clean(spark, source_dir).select(*MODEL_COLUMNS, elapsed_day().alias("day"))
    return model.backtest(S.write_parquet(rows, f"{S.lake_dir(spark, source_dir, 'fraud_model_backtest')}/_clean_rows", ["day"]))


def run_anomaly_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """How far each clean transaction lies from all others, in deviations along their own directions of spread."""
    columns = ("txn_id", "customer_id", "Time", *layout.FEATURE_COLUMNS, "Amount", "Class")
    return anomalies.anomaly_scores(_clean_staged(spark, source_dir, "anomaly_scores", columns))


def run_fraud_score_exports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Job: store the fraud model fitted on the landed history, then score the newly exported transactions with it."""
    folder = S.lake_dir(spark, source_dir, "fraud_score_exports")
    clean = _clean_staged(spark, source_dir, "fraud_score_exports", MODEL_COLUMNS)
    S.write_parquet(model.fit_scorer(clean).coalesce(1), f"{folder}/model")
    score = model.fraud_probability(S.read_current(spark, f"{folder}/model"))
    records = model.unscored_records(_export_records(spark, source_dir, "fraud_score_exports"))
    return S.write_parquet(records.select("txn_id", "customer_id", "Time", "Amount", score.alias("score")), f"{folder}/scores")


def run_feature_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """How far each feature's distribution in each new export file departs from the landed history."""
    history = _clean_staged(spark, source_dir, "feature_drift", tuple(layout.PROFILE_FEATURES))
    return drift.feature_drift(history, drift.clean_by_file(_export_records(spark, source_dir, "feature_drift")))


# Accounts ---------------------------------------------------------------------------------


def run_account_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validity ranges per account version (written as the history table)."""
    history = accounts.account_history(S.card_accounts(spark, source_dir))
    return S.write_parquet(history, f"{S.lake_dir(spark, source_dir, 'accounts')}/account_history")


# Raw exports ------------------------------------------------------------------------------


def run_csv_header_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Header verdict (accepted or why rejected) per raw export file."""
    return exports.header_check(S.txn_csv_lines(spark, source_dir))


def run_csv_type_inference(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type a header-based reader would infer for each column of each accepted export file."""
    return exports.type_inference(S.txn_csv_lines(spark, source_dir))


def run_csv_line_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every export line that cannot be loaded, with the reason (written as the quarantine table)."""
    out = f"{S.lake_dir(spark, source_dir, 'csv_line_quarantine')}/quarantine"
    return S.write_parquet(exports.quarantine(S.txn_csv_lines(spark, source_dir)), out)


def run_ingest_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per export file: lines, loaded records, quarantined and repeated lines."""
    return exports.reconciliation(S.txn_csv_lines(spark, source_dir))


# Jobs -------------------------------------------------------------------------------------


def run_bronze_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Job: parse accepted export files into bronze with lineage; quarantine the rest."""
    out = S.lake_dir(spark, source_dir, "bronze")
    return jobs.bronze_ingest(S.txn_csv_lines(spark, source_dir), f"{out}/bronze", f"{out}/quarantine")


def run_bronze_ingest_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Job: load a folder of CSV export files (subfolders included) into bronze; quarantine the rest."""
    return jobs.bronze_ingest_files(spark, source_dir, S.lake_dir(spark, source_dir, "bronze_files"))


def run_silver_clean(spark: SparkSession, source_dir: str) -> DataFrame:
    """Job: clean landed transactions into silver."""
    out = S.lake_dir(spark, source_dir, "silver")
    return jobs.silver_clean(S.card_txn(spark, source_dir), f"{out}/silver", stage_dir=f"{out}/_clean_rows")


def run_dq_suite(spark: SparkSession, source_dir: str) -> DataFrame:
    """Job: silver, then the six quality reports written as CSV; returns every report line."""
    out = S.lake_dir(spark, source_dir, "dq_suite")
    silver = jobs.silver_clean(S.card_txn(spark, source_dir), f"{out}/silver", stage_dir=f"{out}/_clean_rows")
    lines, _ = jobs.dq_suite(silver, f"{out}/reports")
    return lines


def run_gold_publish(spark: SparkSession, source_dir: str) -> DataFrame:
    """Job: write the five gold tables from the clean rows; returns their row counts."""
    out = S.lake_dir(spark, source_dir, "gold_publish")
    return jobs.gold_publish(_clean(spark, source_dir), out, stage_dir=f"{out}/_clean_rows")


def run_full_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Job: bronze, silver, reports and gold from raw exports in order; returns output row counts."""
    return jobs.full_refresh(S.txn_csv_lines(spark, source_dir), S.lake_dir(spark, source_dir, "full_refresh"))


def run_classic_refresh(spark: SparkSession, csv_dir: str) -> DataFrame:
    """Job: bronze, silver, reports and gold from a folder of CSV files in the original layout without ids; returns the hourly gold table."""
    return jobs.classic_refresh(spark, csv_dir, S.lake_dir(spark, csv_dir, "classic_refresh"))


# Incremental loads ------------------------------------------------------------------------


def run_bronze_append_files(spark: SparkSession, source_dir: str, runs: int = 3) -> DataFrame:
    """Export files arrive over ``runs`` runs in file-name order; each run appends only the
    files it has not seen, and a final run over every file appends nothing new."""
    from pyspark.sql import functions as F

    from cardlake.plans import incremental

    lines = S.txn_csv_lines(spark, source_dir)
    state = S.lake_dir(spark, source_dir, "bronze_append_files", fresh=True)
    arrivals = incremental.arrival_runs(lines, runs)
    for k in range(1, runs + 1):
        visible = lines.join(arrivals.where(F.col("arrival_run") <= k), "file_name", "left_semi")
        incremental.append_new_files(visible, state, f"run-{k}")
    return incremental.append_new_files(lines, state, f"run-{runs + 1}")


def run_bronze_recover_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Job: load the export files that bronze rejects for their layout, matching columns by header name."""
    from cardlake.plans import incremental

    state = S.lake_dir(spark, source_dir, "bronze_recover_files", fresh=True)
    return incremental.recover_rejected_files(S.txn_csv_lines(spark, source_dir), state, "run-1")


def run_incremental_refresh(spark: SparkSession, source_dir: str, runs: int = 2) -> DataFrame:
    """Job: load new export files over ``runs`` runs into a lake that holds the landed transactions; returns its hourly gold table."""
    from pyspark.sql import functions as F

    from cardlake.plans import incremental, refresh

    lines = S.txn_csv_lines(spark, source_dir)
    lake = S.lake_dir(spark, source_dir, "incremental_refresh", fresh=True)
    refresh.start_lake(S.card_txn(spark, source_dir), lake)
    arrivals = incremental.arrival_runs(lines, runs)
    for k in range(1, runs + 1):
        refresh.load_exports(lines.join(arrivals.where(F.col("arrival_run") <= k), "file_name", "left_semi"), lake, f"run-{k}")
    return refresh.read_hourly(spark, lake)


def run_withdraw_deliveries(spark: SparkSession, source_dir: str, landed_on: str = "2026-03-06", replacements: str = "_redelivered.csv") -> DataFrame:
    """Job: take what landed on one UTC date, but for the files that replace faulty ones, out of a lake of the landed transactions; returns the restated hours."""
    from pyspark.sql import functions as F

    from cardlake.functions.columns import utc_date
    from cardlake.plans import refresh

    lake = S.lake_dir(spark, source_dir, "withdraw_deliveries", fresh=True)
    refresh.start_lake(S.card_txn(spark, source_dir), lake)
    faulty = (utc_date("ingestion_timestamp") == F.lit(landed_on).cast("date")) & ~F.col("source_file").endswith(replacements)
    return refresh.withdraw(spark, lake, faulty, f"withdraw-{landed_on}")


def run_gated_publish(spark: SparkSession, source_dir: str, max_rate: float = 0.01) -> DataFrame:
    """Job: publish the landing files that pass the error rules to silver and hold back the others; returns each file's verdict."""
    from cardlake.plans import gate

    folder = S.lake_dir(spark, source_dir, "gated_publish")
    return gate.gated_publish(S.card_txn(spark, source_dir), S.quality_rules(spark, source_dir), folder, max_rate)


def run_fraud_hourly_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Job: publish the hourly fraud table as of every landing date; returns what each version changed."""
    from cardlake.plans import hourly_versions

    folder = S.lake_dir(spark, source_dir, "fraud_hourly_versions", fresh=True)
    return hourly_versions.version_changes(hourly_versions.publish_versions(S.card_txn(spark, source_dir), folder))


def run_silver_append_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge card_txn's landing files into silver batch by batch, in ingestion order."""
    from cardlake.plans import incremental

    state = S.lake_dir(spark, source_dir, "silver_append_merge", fresh=True)
    incremental.merge_landed(S.card_txn(spark, source_dir), state)
    return incremental.read_silver(spark, state)


def run_silver_compact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Job: merge every landing file into silver on its own, then fold the small files that this leaves; returns rows, amount and files per day."""
    from cardlake.plans import incremental

    state = S.lake_dir(spark, source_dir, "silver_compact", fresh=True)
    incremental.merge_landed(S.card_txn(spark, source_dir), state, unit="file")
    incremental.compact_silver(spark, state)
    return incremental.silver_days(spark, state)


def run_fraud_hourly_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keep the hourly fraud table current while merging landing batches into silver."""
    from cardlake.plans import incremental

    state = S.lake_dir(spark, source_dir, "fraud_hourly_merge", fresh=True)
    hourly = f"{state}/fraud_hourly"
    incremental.merge_landed(S.card_txn(spark, source_dir), state, hourly_dir=hourly)
    return incremental.read_hourly(spark, hourly)


def run_account_current(spark: SparkSession, source_dir: str) -> DataFrame:
    """Upsert the account feed in two batches, newest versions first, into the current table."""
    from pyspark.sql import functions as F

    from cardlake.plans import incremental

    feed = S.card_accounts(spark, source_dir)
    state = S.lake_dir(spark, source_dir, "account_current", fresh=True)
    start = F.timestamp_seconds(F.lit(layout.CAPTURE_START_EPOCH_SECONDS))
    incremental.upsert_accounts(feed.where(F.col("updated_at") >= start), state, "feed-recent")
    return incremental.upsert_accounts(feed.where(~(F.col("updated_at") >= start)), state, "feed-earlier")


# Transactions against their history --------------------------------------------------------


def run_velocity_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each clean transaction with its customer's spending in the hour and the day before."""
    return histories.velocity_features(_clean_staged(spark, source_dir, "velocity_features", tuple(histories.KEYS)))


def run_silver_apply_corrections(spark: SparkSession, source_dir: str) -> DataFrame:
    """Job: one current record per transaction id; replaced versions go to a history table."""
    folder = S.lake_dir(spark, source_dir, "silver_apply_corrections")
    versions = S.write_parquet(histories.record_versions(S.card_txn(spark, source_dir)), f"{folder}/_versions")
    current, replaced = histories.corrected_records(versions)
    S.write_parquet(replaced, f"{folder}/history")
    return S.write_parquet(current, f"{folder}/current")


def run_silver_enrich_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Job: each clean transaction with the account version valid at its event time."""
    rows = histories.with_account_state(_clean(spark, source_dir), S.card_accounts(spark, source_dir))
    return S.write_parquet(rows, f"{S.lake_dir(spark, source_dir, 'silver_enrich_accounts')}/enriched")
