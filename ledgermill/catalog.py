"""Registry of the jobs and reports that can run on a ledger directory, keyed by name."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from ledgermill.models import (
    anomalies,
    block_size,
    gas_forecast,
    scam_addresses,
    scam_categories,
    sender_segments,
)
from ledgermill.plans import (
    export_jobs,
    export_profile,
    extracts,
    incremental,
    loads,
    merges,
    old_uploads,
    tokens,
)
from ledgermill.reports import (
    activity,
    addresses,
    blocks,
    contracts,
    deployers,
    estimates,
    fees,
    footprint,
    gas,
    miners,
    network,
    quality,
    scam_cases,
    scam_inflow,
    scam_network,
    uploads,
)
from ledgermill.sources import object_store
from ledgermill.streaming import block_match, events, sessions, totals

_JOBS = (
    object_store.list_export_files,
    export_jobs.monthly_activity_job,
    export_jobs.top_contracts_job,
    export_jobs.top_miners_job,
    export_jobs.scam_inflow_job,
    export_jobs.gas_trends_job,
    export_jobs.block_footprint_job,
    export_jobs.run_all_reports,
    export_profile.export_profile_job,
    extracts.block_storage_savings,
    extracts.scam_category_trend,
    extracts.scam_ranking,
    extracts.scam_payments,
    extracts.export_recipient_months,
    incremental.incremental_monthly_totals,
    loads.load_transactions,
    loads.load_blocks,
    loads.load_contracts,
    loads.quarantine_bad_lines,
    merges.compact_ledger_txs,
    merges.merge_tx_export,
    merges.merge_scam_list,
    old_uploads.old_uploads_to_csv,
    old_uploads.parse_old_uploads,
    old_uploads.old_run_changes,
    tokens.token_balances_job,
    activity.monthly_tx_count,
    activity.monthly_avg_value,
    activity.recipient_mix_rollup,
    activity.daily_activity_rolling,
    activity.capped_result_preview,
    activity.monthly_audit_sample,
    addresses.address_profiles,
    addresses.address_daily_balances,
    addresses.sender_cohort_retention,
    addresses.round_trip_payments,
    blocks.block_utilization,
    blocks.main_chain_blocks,
    contracts.top_contracts,
    contracts.top_contracts_recovered,
    contracts.top_contracts_per_month,
    contracts.top_contract_gas_vs_rest,
    contracts.dormant_contracts,
    contracts.contract_clone_families,
    contracts.contract_method_calls,
    contracts.similar_contracts,
    deployers.contract_deployers,
    estimates.approx_active_addresses,
    estimates.approx_value_quantiles,
    estimates.heavy_recipients,
    estimates.approx_audience_overlap,
    fees.paid_fee_bounds,
    footprint.block_hex_lengths,
    footprint.hex_column_redundancy,
    gas.monthly_gas_price,
    gas.monthly_contract_gas,
    gas.gas_price_percentiles,
    gas.gas_overpayments,
    gas.monthly_fee_split,
    miners.top_miners,
    miners.miner_concentration,
    miners.miner_abandoned_blocks,
    miners.miner_fee_offers,
    network.address_pagerank,
    network.address_components,
    network.payment_rings,
    network.address_communities,
    quality.validation_report,
    quality.block_tx_reconciliation,
    quality.export_feed_reconciliation,
    quality.missing_block_ranges,
    quality.sender_nonce_gaps,
    quality.late_arrival_report,
    scam_cases.scam_lifecycle,
    scam_cases.repeat_scam_victims,
    scam_cases.scam_cashout_delay,
    scam_cases.scam_cashout_destinations,
    scam_cases.scam_match_audit,
    scam_inflow.scam_monthly_by_category,
    scam_inflow.scam_totals,
    scam_inflow.most_lucrative_scam,
    scam_inflow.scam_categories,
    scam_inflow.scam_category_series,
    scam_network.scam_campaigns,
    scam_network.scam_fund_tracing,
    uploads.latest_old_runs,
    uploads.clean_upload_text,
    anomalies.tx_anomaly_scores,
    block_size.block_size_model,
    gas_forecast.gas_price_forecast,
    scam_addresses.scam_address_classifier,
    scam_categories.scam_category_classifier,
    sender_segments.sender_segments,
    block_match.stream_tx_block_match,
    events.stream_tx_ingest,
    events.stream_scam_alerts,
    sessions.stream_sender_sessions,
    totals.stream_monthly_activity,
    totals.stream_contract_totals,
    totals.stream_gas_price_windows,
)

CATALOG: dict[str, Callable[..., DataFrame]] = {job.__name__: job for job in _JOBS}
