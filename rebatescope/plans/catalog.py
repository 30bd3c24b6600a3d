"""Job names mapped to their ``(spark, tables_dir)`` functions, for tools and tests."""

from __future__ import annotations

from rebatescope.plans import analytics, backtest, cases, derive, evaluation, io, leakage, models, patterns, pricing, profiling, quality, reports, scoring, series

JOBS = {
    "top_leakage_lines": leakage.top_leakage_lines,
    "category_mix": profiling.category_mix,
    "group_stats": profiling.group_stats,
    "monthly_claim_volume": profiling.monthly_claim_volume,
    "realization_histogram": profiling.realization_histogram,
    "dispute_totals": profiling.dispute_totals,
    "label_summary": profiling.label_summary,
    "formulary_coverage": profiling.formulary_coverage,
    "top_products": profiling.top_products,
    "steepest_drops": profiling.steepest_drops,
    "table_profile": profiling.table_profile,
    "runout_status": profiling.runout_status,
    "channel_share": profiling.channel_share,
    "net_claims": profiling.net_claims,
    "price_invoices": pricing.price_invoices,
    "price_paid_claims": pricing.price_paid_claims,
    "resolve_eligibility": pricing.resolve_eligibility,
    "contract_timeline": pricing.contract_timeline,
    "restate_closed_quarters": pricing.restate_closed_quarters,
    "trailing_median_change": series.trailing_median_change,
    "period_change": series.period_change,
    "rolling_zscore": series.rolling_zscore,
    "seasonal_residuals": series.seasonal_residuals,
    "control_chart_alarms": series.control_chart_alarms,
    "change_points": series.change_points,
    "peer_zscore": series.peer_zscore,
    "robust_zscore": series.robust_zscore,
    "peer_benchmark": series.peer_benchmark,
    "fence_outliers": series.fence_outliers,
    "dispute_spike_pattern": series.dispute_spike_pattern,
    "validate_rebate_dataset": quality.validate_rebate_dataset,
    "record_violations": quality.record_violations,
    "orphan_key_report": quality.orphan_key_report,
    "net_count_check": quality.net_count_check,
    "gross_cost_check": quality.gross_cost_check,
    "effective_date_check": quality.effective_date_check,
    "baseline_realization_check": quality.baseline_realization_check,
    "contract_sanity_check": quality.contract_sanity_check,
    "payment_tieout": quality.payment_tieout,
    "normalize_ndc_codes": quality.normalize_ndc_codes,
    "orphan_reversal_pattern": quality.orphan_reversal_pattern,
    "product_churn": quality.product_churn,
    "load_claim_feed": quality.load_claim_feed,
    "score_audit_queue": scoring.score_audit_queue,
    "invoice_anomaly_scores": scoring.invoice_anomaly_scores,
    "segment_forest_scores": scoring.segment_forest_scores,
    "queue_precision_recall": evaluation.queue_precision_recall,
    "dollars_captured": evaluation.dollars_captured,
    "detection_summary": evaluation.detection_summary,
    "ranking_curves": evaluation.ranking_curves,
    "audit_window_risk": reports.audit_window_risk,
    "leakage_summary": reports.leakage_summary,
    "time_split": reports.time_split,
    "training_rows": reports.training_rows,
    "config_rules": reports.config_rules,
    "recovery_metrics": reports.recovery_metrics,
    "top_volume_pairs": reports.top_volume_pairs,
    "yield_features": analytics.yield_features,
    "modeling_table": analytics.modeling_table,
    "multi_grain_rollup": analytics.multi_grain_rollup,
    "context_features": analytics.context_features,
    "benchmark_claims": analytics.benchmark_claims,
    "reconcile_rebates": analytics.reconcile_rebates,
    "unmapped_launch_pattern": patterns.unmapped_launch_pattern,
    "yield_collapse_pattern": patterns.yield_collapse_pattern,
    "channel_omission_pattern": patterns.channel_omission_pattern,
    "wrong_exclusion_pattern": patterns.wrong_exclusion_pattern,
    "unit_error_pattern": patterns.unit_error_pattern,
    "guarantee_shortfall_pattern": patterns.guarantee_shortfall_pattern,
    "late_claim_pattern": patterns.late_claim_pattern,
    "tier_mismatch_pattern": patterns.tier_mismatch_pattern,
    "leakage_case_union": patterns.leakage_case_union,
    "expected_recovery": patterns.expected_recovery,
    "materiality_flags": cases.materiality_flags,
    "dollar_priority": cases.dollar_priority,
    "gated_priority": cases.gated_priority,
    "material_queue": cases.material_queue,
    "reason_codes": cases.reason_codes,
    "explain_cases": cases.explain_cases,
    "analyst_workbench": cases.analyst_workbench,
    "case_evidence": cases.case_evidence,
    "cross_grain_gaps": cases.cross_grain_gaps,
    "write_domain_tables": io.write_domain_tables,
    "export_contract_extract": io.export_contract_extract,
    "tokenize_members": io.tokenize_members,
    "pmpm_metrics": io.pmpm_metrics,
    "convert_medical_units": io.convert_medical_units,
    "inject_missing_rebate": backtest.inject_missing_rebate,
    "inject_unmapped_ndc": backtest.inject_unmapped_ndc,
    "inject_yield_collapse": backtest.inject_yield_collapse,
    "inject_channel_omission": backtest.inject_channel_omission,
    "inject_unit_error": backtest.inject_unit_error,
    "inject_dispute_spike": backtest.inject_dispute_spike,
    "inject_missing_true_up": backtest.inject_missing_true_up,
    "build_backtest_set": backtest.build_backtest_set,
    "detector_backtest": backtest.detector_backtest,
    "tail_outlier_scores": models.tail_outlier_scores,
    "select_features": models.select_features,
    "encode_features": models.encode_features,
    "cluster_outliers": models.cluster_outliers,
    "recovery_model": models.recovery_model,
    "expand_claims": derive.expand_claims,
    "derive_drugs": derive.derive_drugs,
    "derive_formulary": derive.derive_formulary,
    "derive_contracts": derive.derive_contracts,
    "claim_quality_flags": quality.claim_quality_flags,
    "quality_scorecard": quality.quality_scorecard,
    "queue_diagnostics": quality.queue_diagnostics,
    "detection_by_type": evaluation.detection_by_type,
    "signal_flags": scoring.signal_flags,
    "score_histogram": scoring.score_histogram,
    "score_new_quarter": scoring.score_new_quarter,
    "recovery_net_value": reports.recovery_net_value,
    "recovery_by_pattern": reports.recovery_by_pattern,
    "executive_summary": reports.executive_summary,
    "audit_queue_history": reports.audit_queue_history,
    "case_audit_trail": reports.case_audit_trail,
    "contract_rate_drift": reports.contract_rate_drift,
    "claim_coverage_check": reports.claim_coverage_check,
    "medical_rebate_gap": reports.medical_rebate_gap,
    "monthly_program_monitor": reports.monthly_program_monitor,
    "dispute_packages": reports.dispute_packages,
    "rebate_change_drivers": reports.rebate_change_drivers,
    "run_report": quality.run_report,
}
