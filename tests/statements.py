"""Map each report that can be expressed in SQL to its equivalent query."""

from marketloom.plans import (
    audits,
    audits_sql,
    backtest,
    backtest_sql,
    consensus,
    consensus_sql,
    dashboard,
    dashboard_sql,
    forecasts,
    forecasts_sql,
    loads,
    loads_sql,
    portfolios,
    portfolios_sql,
    series,
    series_sql,
    streams,
    streams_sql,
    trend,
    trend_sql,
)

STATEMENTS = {
    loads.ticker_universe: loads_sql.TICKER_UNIVERSE,
    loads.ticker_changes: loads_sql.TICKER_CHANGES,
    loads.tickers_through_csv: loads_sql.TICKERS_THROUGH_CSV,
    loads.price_backfill: loads_sql.PRICE_BACKFILL,
    loads.daily_price_load: loads_sql.DAILY_PRICE_LOAD,
    loads.nightly_load_replay: loads_sql.NIGHTLY_LOAD_REPLAY,
    loads.price_history_upsert: loads_sql.PRICE_HISTORY_UPSERT,
    loads.attributes_refresh: loads_sql.ATTRIBUTES_REFRESH,
    loads.ratings_refresh: loads_sql.RATINGS_REFRESH,
    loads.ratings_history_merge: loads_sql.MERGED_RATINGS,
    loads.holders_refresh: loads_sql.HOLDERS_REFRESH,
    loads.holder_field_profile: loads_sql.HOLDER_FIELD_PROFILE,
    loads.unanswered_symbols: loads_sql.MISSING_RESPONSE_SYMBOLS,
    loads.nightly_run: loads_sql.NIGHTLY_TABLE_SIZES,
    trend.completeness_gate: trend_sql.COMPLETENESS_CHECK,
    trend.clean_price_window: trend_sql.CLEAN_PRICE_WINDOW,
    trend.excluded_stocks: trend_sql.EXCLUDED_STOCKS,
    trend.never_negative_prices: trend_sql.NEVER_NEGATIVE_PRICES,
    trend.active_stock_prices: trend_sql.ACTIVE_STOCK_PRICES,
    trend.recently_traded_prices: trend_sql.RECENTLY_TRADED_PRICES,
    trend.trend_report: trend_sql.TREND_REPORT,
    trend.trend_run_backfill: trend_sql.TREND_RUN_BACKFILL,
    trend.growth_toplist: trend_sql.GROWTH_TOPLIST,
    trend.toplist_industry_mix: trend_sql.TOPLIST_INDUSTRY_MIX,
    dashboard.latest_model_run: dashboard_sql.LATEST_MODEL_RUN,
    dashboard.model_view: dashboard_sql.MODEL_VIEW,
    dashboard.screener: dashboard_sql.SCREENER,
    dashboard.screener_page: dashboard_sql.SCREENER_PAGE,
    dashboard.stock_options: dashboard_sql.STOCK_OPTIONS,
    dashboard.scatter_classes: dashboard_sql.SCATTER_CLASSES,
    dashboard.screener_changes: dashboard_sql.SCREENER_CHANGES,
    dashboard.screener_backtest: dashboard_sql.SCREENER_BACKTEST,
    dashboard.screener_analyst_view: dashboard_sql.SCREENER_ANALYST_VIEW,
    dashboard.dashboard_refresh: dashboard_sql.PUBLISHED_STOCKS,
    dashboard.data_freshness: dashboard_sql.DATA_FRESHNESS,
    dashboard.price_panel: dashboard_sql.PRICE_PANEL,
    dashboard.price_json_roundtrip: dashboard_sql.LAST_360_DAYS,
    portfolios.history_trend_fits: portfolios_sql.HISTORY_TREND_FITS,
    portfolios.long_trend_ranking: portfolios_sql.LONG_TREND_RANKING,
    portfolios.long_trend_significance: portfolios_sql.LONG_TREND_SIGNIFICANCE,
    portfolios.whole_share_portfolio: portfolios_sql.WHOLE_SHARE_PORTFOLIO,
    portfolios.fractional_portfolio: portfolios_sql.FRACTIONAL_PORTFOLIO,
    portfolios.portfolio_research_run: portfolios_sql.PORTFOLIOS_BEFORE_AND_AFTER,
    portfolios.top_sector_mix: portfolios_sql.TOP_SECTOR_MIX,
    portfolios.fit_distribution: portfolios_sql.FIT_DISTRIBUTION,
    portfolios.index_growth: portfolios_sql.INDEX_GROWTH,
    series.price_snapshot: series_sql.PRICE_SNAPSHOT_SUMMARY,
    series.trading_day_order: series_sql.TRADING_DAY_ORDER,
    series.series_edges: series_sql.SERIES_EDGES,
    series.extreme_date_closes: series_sql.EXTREME_DATE_CLOSES,
    series.recent_closes: series_sql.RECENT_CLOSES,
    series.period_growth: series_sql.PERIOD_GROWTH,
    series.price_indicators: series_sql.PRICE_INDICATORS,
    series.moving_average_series: series_sql.MOVING_AVERAGE_SERIES,
    series.smooth_prices: series_sql.SMOOTH_PRICES,
    series.benchmark_corr: series_sql.BENCHMARK_CORR,
    series.benchmark_corr_by_date: series_sql.BENCHMARK_CORR_BY_DATE,
    series.correlated_peers: series_sql.CORRELATED_PEERS,
    series.index_peers: series_sql.INDEX_PEERS,
    consensus.grade_counts: consensus_sql.GRADE_COUNTS,
    consensus.unscored_ratings: consensus_sql.UNSCORED_RATINGS,
    consensus.ratings_extract: consensus_sql.RATINGS_EXTRACT,
    consensus.firms_per_month: consensus_sql.FIRMS_PER_MONTH,
    consensus.monthly_consensus: consensus_sql.MONTHLY_CONSENSUS,
    consensus.ratings_in_buy_months: consensus_sql.RATINGS_IN_BUY_MONTHS,
    consensus.consensus_overlay: consensus_sql.CONSENSUS_OVERLAY,
    consensus.unmatched_consensus: consensus_sql.UNMATCHED_CONSENSUS,
    consensus.snap_to_trading_day: consensus_sql.SNAPPED_CONSENSUS,
    consensus.analyst_research_refresh: consensus_sql.CONSENSUS_BEFORE_AND_AFTER,
    consensus.consensus_backtest: consensus_sql.CONSENSUS_BACKTEST,
    backtest.rating_price_window: backtest_sql.RATING_PRICE_WINDOW,
    backtest.rating_outcomes: backtest_sql.RATING_OUTCOMES,
    backtest.accuracy_by_grade: backtest_sql.ACCURACY_BY_GRADE,
    backtest.buy_accuracy_by_firm: backtest_sql.BUY_ACCURACY_BY_FIRM,
    backtest.sell_accuracy_by_firm: backtest_sql.SELL_ACCURACY_BY_FIRM,
    backtest.firm_scorecard: backtest_sql.FIRM_SCORECARD,
    backtest.accuracy_by_exchange: backtest_sql.ACCURACY_BY_EXCHANGE,
    backtest.most_bought: backtest_sql.MOST_BOUGHT,
    backtest.most_sold: backtest_sql.MOST_SOLD,
    backtest.monthly_accuracy: backtest_sql.MONTHLY_ACCURACY,
    backtest.smooth_monthly_accuracy: backtest_sql.SMOOTH_MONTHLY_ACCURACY,
    backtest.grade_anova: backtest_sql.GRADE_ANOVA,
    backtest.firm_anova: backtest_sql.FIRM_ANOVA,
    backtest.growth_by_grade: backtest_sql.GROWTH_BY_GRADE,
    backtest.growth_by_sign: backtest_sql.GROWTH_BY_SIGN,
    backtest.growth_density: backtest_sql.GROWTH_DENSITY,
    backtest.growth_boxplot: backtest_sql.GROWTH_BOXPLOT,
    backtest.firm_boxplot: backtest_sql.FIRM_BOXPLOT,
    audits.stock_coverage: audits_sql.STOCK_COVERAGE,
    audits.daily_coverage: audits_sql.DAILY_COVERAGE,
    audits.exchange_coverage: audits_sql.EXCHANGE_COVERAGE,
    audits.rating_coverage: audits_sql.RATING_COVERAGE,
    audits.null_profile: audits_sql.NULL_PROFILE,
    audits.rows_without_open: audits_sql.ROWS_WITHOUT_OPEN,
    audits.load_calendar: audits_sql.LOAD_CALENDAR,
    audits.negative_profile: audits_sql.NEGATIVE_PROFILE,
    audits.grain_check: audits_sql.GRAIN_CHECK,
    audits.duplicate_bars: audits_sql.DUPLICATE_BARS,
    audits.missing_bars: audits_sql.MISSING_BARS,
    audits.price_jumps: audits_sql.PRICE_JUMPS,
    audits.price_describe: audits_sql.PRICE_DESCRIBE,
    audits.history_length_histogram: audits_sql.HISTORY_LENGTH_HISTOGRAM,
    forecasts.forecast_input: forecasts_sql.FORECAST_INPUT,
    forecasts.future_frame: forecasts_sql.FUTURE_FRAME,
    streams.stream_price_load: streams_sql.NEW_BARS,
    streams.price_history_compaction: streams_sql.HISTORY_AFTER_LOADS,
    streams.stream_trend_refresh: streams_sql.TREND_AFTER_LOADS,
    streams.stream_feed_completeness: streams_sql.FEED_COMPLETENESS,
    streams.stream_monthly_consensus: consensus_sql.MONTHLY_CONSENSUS,
}
