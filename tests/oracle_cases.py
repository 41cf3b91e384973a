"""Pairs of (query, DuckDB SQL) that must agree on the same input tables."""

from ledgerlens.plans import (churn, intake, load, marketing, orderbook, steps, subscriptions,
                             )

CASES = {
    "invoice_conform": (subscriptions.invoice_conform, subscriptions.INVOICE_CONFORM_SQL),
    "cohort_retention": (subscriptions.cohort_retention, subscriptions.COHORT_RETENTION_SQL),
    "retention_curve": (subscriptions.retention_curve, subscriptions.RETENTION_CURVE_SQL),
    "cohort_ltv": (subscriptions.cohort_ltv, subscriptions.COHORT_LTV_SQL),
    "ltv_curve": (subscriptions.ltv_curve, subscriptions.LTV_CURVE_SQL),
    "simple_ltv": (subscriptions.simple_ltv, subscriptions.SIMPLE_LTV_SQL),
    "discount_usage": (subscriptions.discount_usage, subscriptions.DISCOUNT_USAGE_SQL),
    "plan_switches": (subscriptions.plan_switches, subscriptions.PLAN_SWITCHES_SQL),
    "fee_leakage": (subscriptions.fee_leakage, subscriptions.FEE_LEAKAGE_SQL),
    "plan_duration_conflicts": (subscriptions.plan_duration_conflicts, subscriptions.PLAN_DURATION_CONFLICTS_SQL),
    "purchase_conform": (marketing.purchase_conform, marketing.PURCHASE_CONFORM_SQL),
    "ad_spend_conform": (marketing.ad_spend_conform, marketing.AD_SPEND_CONFORM_SQL),
    "cac_report": (marketing.cac_report, marketing.CAC_REPORT_SQL),
    "affiliate_cac_report": (marketing.affiliate_cac_report, marketing.AFFILIATE_CAC_REPORT_SQL),
    "user_ltv_report": (marketing.user_ltv_report, marketing.USER_LTV_REPORT_SQL),
    "campaign_ltv_report": (marketing.campaign_ltv_report, marketing.CAMPAIGN_LTV_REPORT_SQL),
    "campaign_start_dates": (marketing.campaign_start_dates, marketing.CAMPAIGN_START_DATES_SQL),
    "segment_economics": (marketing.segment_economics, marketing.SEGMENT_ECONOMICS_SQL),
    "headline_kpis": (marketing.headline_kpis, marketing.HEADLINE_KPIS_SQL),
    "cost_revenue_trend": (marketing.cost_revenue_trend, marketing.COST_REVENUE_TREND_SQL),
    "filter_options": (marketing.filter_options, marketing.FILTER_OPTIONS_SQL),
    "campaign_funnel": (marketing.campaign_funnel, marketing.CAMPAIGN_FUNNEL_SQL),
    "source_alias_audit": (marketing.source_alias_audit, marketing.SOURCE_ALIAS_AUDIT_SQL),
    "first_touch_attributes": (marketing.first_touch_attributes, marketing.FIRST_TOUCH_ATTRIBUTES_SQL),
    "purchase_duplicates": (marketing.purchase_duplicates, marketing.PURCHASE_DUPLICATES_SQL),
    "purchase_missing_profile": (marketing.purchase_missing_profile, marketing.PURCHASE_MISSING_PROFILE_SQL),
    "purchase_waiting_times": (marketing.purchase_waiting_times, marketing.PURCHASE_WAITING_TIMES_SQL),
    "step_observation_window": (steps.step_observation_window, steps.STEP_OBSERVATION_WINDOW_SQL),
    "step_pre_post_panel": (steps.step_pre_post_panel, steps.STEP_PRE_POST_PANEL_SQL),
    "step_uplift": (steps.step_uplift, steps.STEP_UPLIFT_SQL),
    "step_change_distribution": (steps.step_change_distribution, steps.STEP_CHANGE_DISTRIBUTION_SQL),
    "step_missing_impact": (steps.step_missing_impact, steps.STEP_MISSING_IMPACT_SQL),
    "registration_conflicts": (steps.registration_conflicts, steps.REGISTRATION_CONFLICTS_SQL),
    "book_sequence_gaps": (orderbook.book_sequence_gaps, orderbook.BOOK_SEQUENCE_GAPS_SQL),
    "book_level_monotonicity": (orderbook.book_level_monotonicity, orderbook.BOOK_LEVEL_MONOTONICITY_SQL),
    "book_crossed": (orderbook.book_crossed, orderbook.BOOK_CROSSED_SQL),
    "book_clock_skew": (orderbook.book_clock_skew, orderbook.BOOK_CLOCK_SKEW_SQL),
    "book_rule_violations": (orderbook.book_rule_violations, orderbook.BOOK_RULE_VIOLATIONS_SQL),
    "book_waiting_times": (orderbook.book_waiting_times, orderbook.BOOK_WAITING_TIMES_SQL),
    "churn_by_segment": (churn.churn_by_segment, churn.CHURN_BY_SEGMENT_SQL),
    "tenure_cohorts": (churn.tenure_cohorts, churn.TENURE_COHORTS_SQL),
    "churn_curve": (churn.churn_curve, churn.CHURN_CURVE_SQL),
    "published_rates_paradox": (churn.published_rates_paradox, churn.PUBLISHED_RATES_PARADOX_SQL),
    "service_adoption": (churn.service_adoption, churn.SERVICE_ADOPTION_SQL),
    "charge_box_stats": (churn.charge_box_stats, churn.CHARGE_BOX_STATS_SQL),
    "tenure_kde": (churn.tenure_kde, churn.TENURE_KDE_SQL),
    "subscriber_describe": (churn.subscriber_describe, churn.SUBSCRIBER_DESCRIBE_SQL),
    "coded_correlation": (churn.coded_correlation, churn.CODED_CORRELATION_SQL),
    "load_regularize": (load.load_regularize, load.LOAD_REGULARIZE_SQL),
    "load_resample": (load.load_resample, load.LOAD_RESAMPLE_SQL),
    "load_seasonal_profile": (load.load_seasonal_profile, load.LOAD_SEASONAL_PROFILE_SQL),
    "load_seasonal_matrix": (load.load_seasonal_matrix, load.LOAD_SEASONAL_MATRIX_SQL),
    "load_zscore_anomalies": (load.load_zscore_anomalies, load.LOAD_ZSCORE_ANOMALIES_SQL),
    "load_clip_sigma": (load.load_clip_sigma, load.LOAD_CLIP_SIGMA_SQL),
    "load_lag_features": (load.load_lag_features, load.LOAD_LAG_FEATURES_SQL),
    "load_naive_errors": (load.load_naive_errors, load.LOAD_NAIVE_ERRORS_SQL),
    "repurchase_curve": (marketing.repurchase_curve, marketing.REPURCHASE_CURVE_SQL),
    "acquisition_payback": (marketing.acquisition_payback, marketing.ACQUISITION_PAYBACK_SQL),
    "upgrade_offers": (subscriptions.upgrade_offers, subscriptions.UPGRADE_OFFERS_SQL),
    "feed_surge_alerts": (orderbook.feed_surge_alerts, orderbook.FEED_SURGE_ALERTS_SQL),
    "raw_table_tests": (intake.raw_table_tests, intake.RAW_TABLE_TESTS_SQL),
}
