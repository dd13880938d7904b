"""Registry of built-in queries. Each takes a SparkSession and the fleet data directory."""

from odoflow.plans.alerts.cars import (
    approx_heavy_alert_cars,
    rolling_car_alerts,
    top_alerting_cars,
    window_peak_alerts,
)
from odoflow.plans.alerts.counters import (
    alert_counters_backfill,
    alert_cube,
    alert_spike_windows,
    counters_by_grain,
)
from odoflow.plans.alerts.rules import (
    alerts_tagged,
    gear_mismatch_matrix,
    rule_outcome_counts,
    threshold_sweep,
)
from odoflow.plans.alerts.sampling import alert_review_sample
from odoflow.plans.driving.activity import approx_active_cars, car_days_incremental
from odoflow.plans.driving.manoeuvres import gear_shift_counts, harsh_speed_changes
from odoflow.plans.driving.scorecards import (
    driver_scorecard,
    driver_scorecard_as_of,
    speed_percentiles,
)
from odoflow.plans.driving.trips import car_trips, fleet_peak_usage, speeding_episodes
from odoflow.plans.enrichment.backfill import (
    enrich_as_of,
    enrich_backfill,
    enrich_keep_unmatched,
)
from odoflow.plans.enrichment.unmatched import (
    enrich_drop_report,
    retry_unmatched_readings,
)
from odoflow.plans.fleet.audits import dimension_audit, dimension_key_check
from odoflow.plans.fleet.changes import cars_history, cars_upsert
from odoflow.plans.fleet.dimensions import (
    cars_dimension_build,
    colors_dimension_load,
    models_dimension_load,
)
from odoflow.plans.fleet.pools import driver_car_pools
from odoflow.plans.learning.forecast import alert_volume_forecast
from odoflow.plans.learning.gear_lines import reading_anomalies, rpm_speed_fit
from odoflow.plans.learning.gear_prediction import gear_classifier
from odoflow.plans.learning.rpm_limits import rpm_limits_clipped
from odoflow.plans.learning.speeding_risk import speeding_risk_model
from odoflow.plans.learning.styles import driving_style_clusters
from odoflow.plans.learning.unusual_trips import unusual_trip_detection
from odoflow.plans.publishing.sensor_topic import fleet_sample_publish, publish_readings
from odoflow.plans.quality.delivery import (
    fast_clock_report,
    late_alert_audit,
    lateness_sweep,
    repeated_event_report,
)
from odoflow.plans.quality.event_keys import event_surrogate_keys
from odoflow.plans.quality.latency import chain_latency
from odoflow.plans.quality.payloads import (
    decode_sensor_messages,
    payload_field_profile,
    stage_funnel,
)
from odoflow.plans.quality.reconciliation import topic_reconciliation, topic_repair
from odoflow.plans.quality.sensors import (
    fill_missing_measures,
    sensor_health,
    stuck_sensor_runs,
)
from odoflow.streaming.alerting import (
    stream_alerts,
    stream_alerts_restart,
    stream_route_by_rule,
)
from odoflow.streaming.brands import approx_rpm_quantiles, stream_fused_alert_rates
from odoflow.streaming.bursts import stream_alert_bursts
from odoflow.streaming.chain import stream_chain, stream_fused_counters
from odoflow.streaming.correlation import stream_overrev_then_speeding
from odoflow.streaming.counters import (
    stream_alert_counters,
    stream_counter_changelog,
    stream_counters_closed,
    stream_counters_distinct,
    stream_counters_sliding,
    stream_counters_upsert,
)
from odoflow.streaming.enrichment import stream_enrich, stream_enrich_refresh
from odoflow.streaming.landing import quarantine_bad_messages, stream_dedup_events
from odoflow.streaming.notifications import stream_alert_cooldown
from odoflow.streaming.presence import stream_latest_car_state, stream_silence_gaps

QUERIES = {
    query.__name__: query
    for query in (
        top_alerting_cars,
        window_peak_alerts,
        rolling_car_alerts,
        approx_heavy_alert_cars,
        alert_counters_backfill,
        counters_by_grain,
        alert_cube,
        alert_spike_windows,
        alerts_tagged,
        rule_outcome_counts,
        threshold_sweep,
        gear_mismatch_matrix,
        alert_review_sample,
        car_days_incremental,
        approx_active_cars,
        harsh_speed_changes,
        gear_shift_counts,
        driver_scorecard,
        driver_scorecard_as_of,
        speed_percentiles,
        car_trips,
        speeding_episodes,
        fleet_peak_usage,
        enrich_backfill,
        enrich_keep_unmatched,
        enrich_as_of,
        enrich_drop_report,
        retry_unmatched_readings,
        dimension_key_check,
        dimension_audit,
        cars_upsert,
        cars_history,
        models_dimension_load,
        colors_dimension_load,
        cars_dimension_build,
        driver_car_pools,
        alert_volume_forecast,
        rpm_speed_fit,
        reading_anomalies,
        gear_classifier,
        rpm_limits_clipped,
        speeding_risk_model,
        driving_style_clusters,
        unusual_trip_detection,
        fleet_sample_publish,
        publish_readings,
        late_alert_audit,
        lateness_sweep,
        fast_clock_report,
        repeated_event_report,
        event_surrogate_keys,
        decode_sensor_messages,
        payload_field_profile,
        stage_funnel,
        chain_latency,
        topic_reconciliation,
        topic_repair,
        sensor_health,
        stuck_sensor_runs,
        fill_missing_measures,
        stream_alerts,
        stream_alerts_restart,
        stream_route_by_rule,
        stream_fused_alert_rates,
        approx_rpm_quantiles,
        stream_alert_bursts,
        stream_chain,
        stream_fused_counters,
        stream_overrev_then_speeding,
        stream_alert_counters,
        stream_counters_sliding,
        stream_counters_closed,
        stream_counter_changelog,
        stream_counters_upsert,
        stream_counters_distinct,
        stream_enrich,
        stream_enrich_refresh,
        quarantine_bad_messages,
        stream_dedup_events,
        stream_alert_cooldown,
        stream_latest_car_state,
        stream_silence_gaps,
    )
}
