"""End-to-end jobs: each reads its tables from a data folder and returns the
result DataFrame with the analysis defaults.

Every job takes ``(spark, data_dir)`` plus optional keyword parameters; the data
folder holds one Parquet table per name (``ga_events.parquet`` and so on, or
folders of that name). Jobs that must persist a table write it under the
session's shared folder (``spark.checkpoint.dir``) and return the written copy.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clicktrail.config import DEFAULT_SITE, FEATURE_END, FEATURE_START, SiteConfig
from clicktrail.operators import (
    features,
    funnels,
    journeys,
    models,
    navigation,
    preprocess,
    profile,
    quality,
    retention,
    reviews,
    traffic,
    users,
)
from clicktrail.plans.charts import export_chart
from clicktrail.plans.ingest import DAILY_USERS, history_of, ingest_daily_export, merge_shards, users_seen_before
from clicktrail.plans.scoring import score_new_users, train_and_store
from clicktrail.session import work_path
from clicktrail.sources import files
from clicktrail.sources.ga_export import (
    read_articles,
    read_events,
    read_reviews,
    scan_date_range,
    table_path,
)
from clicktrail.sources.stored import stored_once


#: What the sign-up features are made for when nothing else is asked.
DEFAULT_FEATURES = (FEATURE_START, FEATURE_END, DEFAULT_SITE)


def events(spark: SparkSession, data_dir: str, table: str = "ga_events") -> DataFrame:
    return read_events(spark, table_path(data_dir, table))


# ---------------------------------------------------------------- dashboard


def cohort_retention(spark, data_dir, start=None, end=None, first_event="Home", return_event="Chat", site=DEFAULT_SITE):
    """Cumulative returning user-days per daily cohort and later date."""
    return retention.cohort_retention(events(spark, data_dir), start, end, first_event, return_event, site)


def cohort_retention_users(spark, data_dir, start=None, end=None, first_event="Home", return_event="Chat", site=DEFAULT_SITE):
    """Cohort users still returning on or after each later date."""
    return retention.cohort_retention_users(events(spark, data_dir), start, end, first_event, return_event, site)


def approx_cohort_retention_users(spark, data_dir, start=None, end=None, first_event="Home", return_event="Chat", site=DEFAULT_SITE):
    """Sketch-estimated cohort retention over users."""
    return retention.approx_cohort_retention_users(events(spark, data_dir), start, end, first_event, return_event, site)


def cohort_retention_weekly(spark, data_dir, start=None, end=None, first_event="Home", return_event="Chat", site=DEFAULT_SITE):
    """Users of weekly cohorts returning in each later week, for ranges too long to read by day."""
    return retention.cohort_retention_weekly(events(spark, data_dir), start, end, first_event, return_event, site)


def dashboard_chart_export(spark, data_dir, output: str | None = None):
    """The cohort and journey reports as files sorted as the dashboard's charts read them."""
    base = output or work_path(spark, "charts")
    cohort = export_chart(cohort_retention(spark, data_dir), "cohort", f"{base}/cohort")
    return cohort.unionByName(export_chart(user_journey_edges(spark, data_dir), "journey", f"{base}/journey"))


def user_journey_edges(spark, data_dir, start=None, end=None, signup_filter="All", channel_groups=None,
                       session_lo=None, session_hi=None, selected_events=(), site=DEFAULT_SITE):
    """Sankey edges of a user segment's sessions, a session being one session id."""
    return journeys.user_journey(
        events(spark, data_dir), start, end, signup_filter, channel_groups, session_lo, session_hi,
        selected_events, per_user_sessions=False, site=site,
    )


def user_journey_edges_per_user(spark, data_dir, start=None, end=None, signup_filter="All", channel_groups=None,
                                session_lo=None, session_hi=None, selected_events=(), site=DEFAULT_SITE):
    """Sankey edges with sessions keyed by (user, session id)."""
    return journeys.user_journey(
        events(spark, data_dir), start, end, signup_filter, channel_groups, session_lo, session_hi,
        selected_events, per_user_sessions=True, site=site,
    )


def approx_journey_edges(spark, data_dir, lg_config_k: int = 14, site=DEFAULT_SITE):
    """Journey edges (dashboard defaults) with sketch-estimated session counts."""
    return journeys.user_journey(events(spark, data_dir), site=site, approx_lg_k=lg_config_k)


def session_step_sequences(spark, data_dir, start=None, end=None, site=DEFAULT_SITE):
    """Ordered, repeat-collapsed step list of every (user, session)."""
    return journeys.session_step_sequences(scan_date_range(events(spark, data_dir), start, end), site)


def journey_path_counts(spark, data_dir, site=DEFAULT_SITE):
    """Sessions and users following each complete step path."""
    return journeys.journey_path_counts(session_step_sequences(spark, data_dir, site=site))


def product_view_referrers(spark, data_dir, start=None, end=None, session_slot="string", site=DEFAULT_SITE):
    """Product page views without reloads, with the previous page and its category."""
    ev = scan_date_range(events(spark, data_dir), start, end)
    return navigation.product_view_referrers(ev, session_slot, site)


def product_view_counts(spark, data_dir, site=DEFAULT_SITE):
    """Views and viewers per product page and previous-page category."""
    return navigation.product_view_counts(product_view_referrers(spark, data_dir, site=site))


def product_co_views(spark, data_dir):
    """Products viewed together in one session, for 'also viewed' suggestions."""
    return navigation.product_co_views(events(spark, data_dir))


def conversion_funnels(spark, data_dir, site=DEFAULT_SITE):
    """Users of each channel reaching each step from basket to purchase and from specialist to payment."""
    return funnels.conversion_funnels(events(spark, data_dir), site)


def search_result_clicks(spark, data_dir, start=None, end=None, site=DEFAULT_SITE):
    """De-duplicated, cleaned search-result clicks."""
    return navigation.search_result_clicks(scan_date_range(events(spark, data_dir), start, end), site)


def search_term_counts(spark, data_dir, site=DEFAULT_SITE):
    """Clicks and users per normalised search term."""
    return navigation.search_term_counts(search_result_clicks(spark, data_dir, site=site))


def search_outcomes(spark, data_dir):
    """Searches for each term that led to a click, were reworded or given up."""
    return navigation.search_outcomes(events(spark, data_dir))


def approx_top_search_terms(spark, data_dir, k: int = 50, site=DEFAULT_SITE):
    """The most clicked normalised search terms, ranked."""
    return navigation.top_search_terms(search_result_clicks(spark, data_dir, site=site), k)


def article_click_counts(spark, data_dir, site=DEFAULT_SITE):
    """Search-result clicks and users per catalogue article."""
    arts = read_articles(spark, table_path(data_dir, "site_articles"))
    return navigation.article_click_counts(search_result_clicks(spark, data_dir, site=site), arts)


def search_click_source_daily(spark, data_dir, site=DEFAULT_SITE):
    """Search-result clicks and users per UTC day and click source."""
    return navigation.search_click_source_daily(search_result_clicks(spark, data_dir, site=site))


# ---------------------------------------------------------------- traffic and users


def daily_active_users(spark, data_dir):
    """Events, users and sessions per UTC day."""
    return traffic.daily_active_users(events(spark, data_dir))


def approx_daily_active_users(spark, data_dir, lg_config_k: int = 16):
    """Sketch-estimated users and exact events per UTC day."""
    return traffic.approx_daily_active_users(events(spark, data_dir), lg_config_k)


def rolling_active_users(spark, data_dir):
    """Estimated users of the last 1, 7 and 28 days for every day, from stored daily summaries."""
    return traffic.rolling_active_users(history_of(spark, table_path(data_dir, "ga_events"), DAILY_USERS))


def page_performance(spark, data_dir):
    """Views, entrances, exits, bounces and engaged time of each page."""
    return traffic.page_performance(events(spark, data_dir))


def daily_page_category_views(spark, data_dir, site=DEFAULT_SITE):
    """Page views and viewers per shard and page category."""
    return traffic.daily_page_category_views(events(spark, data_dir), site)


def late_arrival_matrix(spark, data_dir, site=DEFAULT_SITE):
    """Rows per site-local event day and the shard they arrived in."""
    return traffic.late_arrival_matrix(events(spark, data_dir), site)


def new_users_daily(spark, data_dir, site=DEFAULT_SITE):
    """New users per UTC day of first event, by first-touch channel."""
    return users.new_users_daily(events(spark, data_dir), site)


def user_first_touch_channel(spark, data_dir, start=None, end=None, site=DEFAULT_SITE):
    """Each user's first-touch source, medium and channel group."""
    return users.first_touch(scan_date_range(events(spark, data_dir), start, end), site)


def user_landing_page(spark, data_dir, start=None, end=None, site=DEFAULT_SITE):
    """Each user's first viewed page and its category."""
    return users.landing_page(scan_date_range(events(spark, data_dir), start, end), site)


def session_bounds(spark, data_dir, start=None, end=None):
    """Start, end, length and events of every user session."""
    return users.session_bounds(scan_date_range(events(spark, data_dir), start, end))


def user_engagement_seconds(spark, data_dir, start=None, end=None, site=DEFAULT_SITE):
    """Engagement seconds of each user before their first sign-up."""
    kept = users.before_conversion(scan_date_range(events(spark, data_dir), start, end), site)
    return users.engagement_seconds(kept)


def user_section_page_views(spark, data_dir, start=None, end=None, site=DEFAULT_SITE):
    """Explore and shop sub-page views of each user before their first sign-up."""
    kept = users.before_conversion(scan_date_range(events(spark, data_dir), start, end), site)
    return users.section_page_views(kept)


def user_first_signup(spark, data_dir, start=None, end=None, site=DEFAULT_SITE):
    """First sign-up time, date and session number of each signed-up user."""
    return users.first_signup(scan_date_range(events(spark, data_dir), start, end), site)


def signup_session_distribution(spark, data_dir, site=DEFAULT_SITE):
    """Users by the session number of their first sign-up."""
    first = user_first_signup(spark, data_dir, site=site)
    counts = first.groupBy("signup_session_number").agg(F.count(F.lit(1)).alias("users"))
    return counts.select(
        "signup_session_number", "users", (F.col("users") / F.sum("users").over(Window.partitionBy())).alias("share")
    )


def new_users_in_range(spark, data_dir, start=FEATURE_START, end=FEATURE_END):
    """Users whose first event falls in the shard range."""
    known = users_seen_before(spark, table_path(data_dir, "ga_events"), start)
    return users.new_users_in_range(events(spark, data_dir), start, end, known)


def pre_signup_events(spark, data_dir, start=None, end=None, site=DEFAULT_SITE):
    """Each user's events up to their first sign-up (all events without one)."""
    return users.pre_signup_events(scan_date_range(events(spark, data_dir), start, end), site)


# ---------------------------------------------------------------- export hygiene


def exact_resend_removal(spark, data_dir):
    """Distinct event rows with their number of copies."""
    return quality.exact_resend_removal(events(spark, data_dir))


def shard_quality_report(spark, data_dir, site=DEFAULT_SITE, output: str | None = None):
    """Per-shard counts of rows breaking expectations, written as a table."""
    report = quality.shard_quality_report(events(spark, data_dir), site)
    path = output or work_path(spark, "shard_quality")
    files.write_parquet(report, path)
    return spark.read.parquet(path)


def param_key_profile(spark, data_dir):
    """Per event name and parameter key: presence and filled value slots."""
    return quality.param_key_profile(events(spark, data_dir))


def event_param_flatten(spark, data_dir):
    """Events with their known parameters as typed columns."""
    return quality.event_param_flatten(events(spark, data_dir))


def event_param_entries(spark, data_dir):
    """One row per parameter entry of every event."""
    return quality.event_param_entries(events(spark, data_dir))


def intraday_daily_reconciliation(spark, data_dir):
    """Rows each export copy has that the other lacks, per shared shard."""
    return quality.intraday_daily_reconciliation(events(spark, data_dir), events(spark, data_dir, "ga_events_intraday"))


# ---------------------------------------------------------------- reviews


def _reviews(spark, data_dir):
    return read_reviews(spark, table_path(data_dir, "conversation_reviews"))


def review_tag_counts(spark, data_dir):
    """Occurrences of each review tag, most frequent first."""
    return reviews.review_tag_counts(_reviews(spark, data_dir))


def tag_file_counts(spark, data_dir, output: str | None = None):
    """Tag counts from text files of tag lists, which are first exported from the reviews."""
    path = output or work_path(spark, "tag_lists")
    lists = reviews.unique_reviews(_reviews(spark, data_dir)).select("tags").dropna()
    lists.write.mode("overwrite").text(path)
    return reviews.tag_counts(files.read_lines(spark, path))


def review_tag_ratings(spark, data_dir):
    """Reviews, rated reviews and mean rating per tag."""
    return reviews.review_tag_ratings(_reviews(spark, data_dir))


def reviewer_daily_reviews(spark, data_dir):
    """Review workload and grading per reviewer and UTC day."""
    return reviews.reviewer_daily_reviews(_reviews(spark, data_dir))


def review_ingest(spark, data_dir, output: str | None = None):
    """Clean review table keyed by review id; out-of-range ratings quarantined."""
    clean, bad = reviews.clean_reviews(_reviews(spark, data_dir))
    base = output or work_path(spark, "reviews")
    files.write_parquet(clean, f"{base}/reviews")
    files.write_parquet(bad, f"{base}/quarantine")
    return spark.read.parquet(f"{base}/reviews")


# ---------------------------------------------------------------- features and profiles


def feature_table(spark, data_dir, start=FEATURE_START, end=FEATURE_END, output: str | None = None,
                  site: SiteConfig = DEFAULT_SITE):
    """Per-user sign-up features as a written table, so that later steps don't
    aggregate the events again. Without ``output`` one that was written before for
    the same range, site and source files is read again."""
    source = table_path(data_dir, "ga_events")
    build = lambda: features.signup_features(events(spark, data_dir), start, end, users_seen_before(spark, source, start), site)
    if output is None:
        return stored_once(spark, "feature_table", source, (str(start), str(end), site), build)
    files.write_parquet(build(), output)
    return spark.read.parquet(output)


def signup_features(spark, data_dir, start=FEATURE_START, end=FEATURE_END, output: str | None = None,
                    site: SiteConfig = DEFAULT_SITE):
    """Per-user sign-up features, written as Parquet and exported as CSV."""
    base = output or work_path(spark, "signup_features")
    written = feature_table(spark, data_dir, start, end, f"{base}/table", site)
    files.write_csv(written, f"{base}/csv")
    return written


def signup_feature_csv_import(spark, data_dir, output: str | None = None):
    """The feature table read back from its CSV export, typed, so that training can start from files."""
    base = output or work_path(spark, "signup_features")
    exported = signup_features(spark, data_dir, output=base)
    return files.read_csv(spark, f"{base}/csv", exported.schema)


def _complete_features(spark, data_dir):
    return profile.complete_rows(feature_table(spark, data_dir))


def channel_signup_rates(spark, data_dir):
    return features.signup_rates(feature_table(spark, data_dir), "first_traffic_channel_group")


def landing_category_signup_rates(spark, data_dir):
    return features.signup_rates(feature_table(spark, data_dir), "landing_page_category")


def signup_class_balance(spark, data_dir):
    return profile.class_balance(_complete_features(spark, data_dir))


def signup_category_share(spark, data_dir):
    return profile.category_share(
        _complete_features(spark, data_dir), ["first_traffic_channel_group", "landing_page_category"]
    )


def signup_channel_crosstab(spark, data_dir):
    return profile.channel_crosstab(_complete_features(spark, data_dir))


def engagement_histogram(spark, data_dir):
    return profile.engagement_histogram(_complete_features(spark, data_dir))


def engagement_faceted_histogram(spark, data_dir):
    return profile.engagement_faceted_histogram(_complete_features(spark, data_dir))


def signup_class_means(spark, data_dir):
    return profile.class_means(_complete_features(spark, data_dir))


def approx_engagement_quantiles(spark, data_dir):
    return profile.approx_engagement_quantiles(feature_table(spark, data_dir))


# ---------------------------------------------------------------- models


def signup_feature_encoding(spark, data_dir, output: str | None = None):
    """Encoded feature table: scaled numerics and category indicators."""
    build = lambda: preprocess.signup_feature_encoding(feature_table(spark, data_dir))[0]
    if output is None:
        return stored_once(spark, "signup_encoding", table_path(data_dir, "ga_events"), DEFAULT_FEATURES, build)
    files.write_parquet(build(), output)
    return spark.read.parquet(output)


def signup_test_split(spark, data_dir, seed: int = 42):
    return preprocess.test_split(signup_feature_encoding(spark, data_dir), seed)


def signup_class_weights(spark, data_dir, seed: int = 42):
    train, _ = preprocess.split_rows(signup_feature_encoding(spark, data_dir), seed)
    return preprocess.class_weights(train)


def fitted_model(spark, data_dir, kind: str, **params) -> models.FittedModel:
    return models.fit_signup_model(signup_feature_encoding(spark, data_dir), kind, **params)


def model_scores(spark, data_dir, kind: str) -> DataFrame:
    """Scores of a model's test users, stored with the first question about them."""
    build = lambda: models.score(fitted_model(spark, data_dir, kind))
    return stored_once(spark, "model_scores", table_path(data_dir, "ga_events"), (kind, *DEFAULT_FEATURES), build)


def _report(spark, data_dir, kind):
    return models.classification_report(spark, model_scores(spark, data_dir, kind))


def signup_logistic_report(spark, data_dir):
    return _report(spark, data_dir, "logistic")


def signup_tree_report(spark, data_dir):
    return _report(spark, data_dir, "tree")


def signup_forest_report(spark, data_dir):
    return _report(spark, data_dir, "forest")


def signup_test_scores(spark, data_dir):
    return model_scores(spark, data_dir, "logistic")


def signup_confusion_matrix(spark, data_dir):
    return models.confusion_matrix(signup_test_scores(spark, data_dir))


def logistic_coefficients(spark, data_dir):
    return models.coefficients(spark, fitted_model(spark, data_dir, "logistic"))


def tree_feature_importance(spark, data_dir):
    return models.feature_importance(spark, fitted_model(spark, data_dir, "tree"))


def forest_feature_importance(spark, data_dir):
    return models.feature_importance(spark, fitted_model(spark, data_dir, "forest"))


def forest_partial_dependence(spark, data_dir):
    return models.partial_dependence(fitted_model(spark, data_dir, "forest"))


def logistic_partial_dependence(spark, data_dir):
    """Mean sign-up probability of the logistic model along the forest's grid of engagement seconds."""
    encoded = signup_feature_encoding(spark, data_dir)
    _, forest_test = preprocess.split_rows(encoded, models.SPLIT_SEED["forest"])
    fitted = models.fit_signup_model(encoded, "logistic")
    return models.partial_dependence(fitted, models.dependence_grid(forest_test))


def _scores_of_all_models(spark, data_dir):
    scored = [model_scores(spark, data_dir, kind).withColumn("model", F.lit(kind)) for kind in models.SPLIT_SEED]
    return reduce(DataFrame.unionByName, scored)


def signup_roc_curve(spark, data_dir):
    """ROC points of the three sign-up models on their test users."""
    return models.roc_curve(_scores_of_all_models(spark, data_dir))


def signup_precision_recall_curve(spark, data_dir):
    """Precision and recall of the three sign-up models at every score, for choosing an operating point."""
    return models.precision_recall_curve(_scores_of_all_models(spark, data_dir))


def signup_logistic_tuning(spark, data_dir):
    """Cross-validated ROC AUC of the logistic model for each regularisation strength."""
    train, _ = preprocess.split_rows(signup_feature_encoding(spark, data_dir), models.SPLIT_SEED["logistic"])
    return spark.createDataFrame(models.tune_logistic(train), "c double, folds int, mean_roc_auc double, best boolean")


def signup_new_user_scoring(spark, data_dir, train_start=FEATURE_START, train_end="2026-03-08",
                            score_start="2026-03-09", score_end=FEATURE_END, output: str | None = None):
    """Scores of newly arrived users by a model trained on earlier ones and stored."""
    base = output or work_path(spark, "new_user_scores")
    train_and_store(feature_table(spark, data_dir, train_start, train_end), base)
    arrived = feature_table(spark, data_dir, score_start, score_end)
    files.write_parquet(score_new_users(spark, arrived, base), f"{base}/scores")
    return spark.read.parquet(f"{base}/scores")


def tree_node_table(spark, data_dir, max_depth: int = 5):
    fitted = fitted_model(spark, data_dir, "tree")
    return models.tree_nodes(spark, fitted, work_path(spark, "tree_model"), max_depth)


def signup_model_comparison(spark, data_dir):
    rows = [models.model_summary(kind, model_scores(spark, data_dir, kind)) for kind in ("logistic", "tree", "forest")]
    return spark.createDataFrame(
        [(r["model"], r["test_rows"], r["positive_rows"], r["roc_auc"], r["f1_signed_up"], r["accuracy"]) for r in rows],
        "model string, test_rows bigint, positive_rows bigint, roc_auc double, f1_signed_up double, accuracy double",
    )


# ---------------------------------------------------------------- loading and requests


def daily_export_ingest(spark, data_dir, start=None, end=None, store: str | None = None):
    """Typed event table partitioned by shard date; reruns replace their shards."""
    return ingest_daily_export(spark, table_path(data_dir, "ga_events"), store or work_path(spark, "event_table"), start, end)


def user_profile_upsert(spark, data_dir, base: str | None = None, shards=None):
    """One profile row per user, merged shard by shard into a user table."""
    return merge_shards(spark, events(spark, data_dir), shards, base or work_path(spark, "user_profiles"))


def report_request_validation(spark, data_dir, output: str | None = None):
    """Parsed saved report parameters with validity and reason; bad ones quarantined."""
    from clicktrail.plans.reports import validate_requests
    from clicktrail.sources.ga_export import read_report_requests

    checked = validate_requests(read_report_requests(spark, table_path(data_dir, "report_requests")))
    base = output or work_path(spark, "report_requests")
    files.write_parquet(checked, f"{base}/checked")
    written = spark.read.parquet(f"{base}/checked")
    files.write_parquet(written.where(~F.col("valid")), f"{base}/quarantine")
    return written


def dashboard_report_runs(spark, data_dir, output: str | None = None):
    """Run every valid saved report request and write its result."""
    from clicktrail.plans.reports import run_saved_reports

    return run_saved_reports(spark, data_dir, output or work_path(spark, "report_runs"))


# ---------------------------------------------------------------- streaming


# With ``base``, the folder of an earlier run, a job goes on from that run's checkpoint.


def _stream_dirs(spark, name: str, base: str | None) -> tuple[str, str]:
    base = base or work_path(spark, name)
    return f"{base}/output", f"{base}/checkpoint"


def streaming_search_clicks(spark, data_dir, max_files_per_trigger=None, base: str | None = None):
    """Cleaned, de-duplicated search clicks kept current from the intraday stream."""
    from clicktrail.streaming.intraday import stream_search_clicks

    out, ck = _stream_dirs(spark, "stream_search_clicks", base)
    stream_search_clicks(spark, table_path(data_dir, "ga_events_intraday"), out, ck, max_files_per_trigger=max_files_per_trigger)
    return spark.read.parquet(out)


def streaming_page_category_views(spark, data_dir, max_files_per_trigger=None, base: str | None = None):
    """Running page views and users per shard and page category from the intraday stream."""
    from clicktrail.streaming.intraday import stream_page_category_views

    out, ck = _stream_dirs(spark, "stream_page_views", base)
    stream_page_category_views(spark, table_path(data_dir, "ga_events_intraday"), out, ck, max_files_per_trigger=max_files_per_trigger)
    return spark.read.parquet(out)


def streaming_hourly_signups(spark, data_dir, max_files_per_trigger=None, base: str | None = None):
    """Sign-ups and signing-up users per UTC hour from the intraday stream."""
    from clicktrail.streaming.intraday import stream_hourly_signups

    out, ck = _stream_dirs(spark, "stream_hourly_signups", base)
    stream_hourly_signups(spark, table_path(data_dir, "ga_events_intraday"), out, ck, max_files_per_trigger=max_files_per_trigger)
    return spark.read.parquet(out)


def streaming_hourly_sessions(spark, data_dir, max_files_per_trigger=None, base: str | None = None):
    """Events, users and sessions per UTC hour from the intraday stream."""
    from clicktrail.streaming.intraday import stream_hourly_sessions

    out, ck = _stream_dirs(spark, "stream_hourly_sessions", base)
    stream_hourly_sessions(spark, table_path(data_dir, "ga_events_intraday"), out, ck, max_files_per_trigger=max_files_per_trigger)
    return spark.read.parquet(out)


def streaming_review_tag_counts(spark, data_dir, max_files_per_trigger=None, base: str | None = None):
    """Review tag counts kept current as reviews stream in."""
    from clicktrail.streaming.intraday import stream_review_tag_counts

    out, ck = _stream_dirs(spark, "stream_review_tags", base)
    stream_review_tag_counts(spark, table_path(data_dir, "conversation_reviews"), out, ck, max_files_per_trigger=max_files_per_trigger)
    return spark.read.parquet(out)


def intraday_stream_merge(spark, data_dir, max_files_per_trigger=None, base: str | None = None):
    """Live event table: daily shards, plus streamed intraday rows of days not yet final."""
    from clicktrail.streaming.intraday import land_daily_shards, publish_live_table, stream_intraday_rows

    base = base or work_path(spark, "live_events")
    land_daily_shards(spark, table_path(data_dir, "ga_events"), base)
    stream_intraday_rows(
        spark, table_path(data_dir, "ga_events_intraday"), base, f"{base}/checkpoint", max_files_per_trigger=max_files_per_trigger
    )
    return publish_live_table(spark, base, f"{base}/live")
