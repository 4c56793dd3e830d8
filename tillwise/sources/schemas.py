"""Schemas of the raw tables. Timestamps have no time zone."""

SCHEMAS = {
    "invoice_lines": """
        invoice string, stock_code string, description string, quantity bigint,
        invoice_date timestamp_ntz, price double, customer_id bigint, country string,
        extract_date date""",
    "customer_months": """
        customer_id bigint, snapshot_date date, segment string, signup_channel string,
        recency_days double, frequency_90d double, monetary_90d double, tenure_days double,
        support_tickets_90d double, web_sessions_30d double, live_score double,
        shadow_score double, churn_label_180d int, future_revenue_180d double""",
    "score_requests": """
        request_id bigint, requested_at timestamp_ntz, caller string, body string,
        latency_ms double""",
    "web_events": """
        event_id bigint, event_time timestamp_ntz, visitor_id bigint, event_type string,
        item_id bigint, transaction_id bigint""",
    "item_properties": """
        item_id bigint, changed_at timestamp_ntz, property_name string, property_value string""",
    "journeys": """
        journey_id bigint, segment string, started_at timestamp_ntz, path array<string>,
        converted boolean""",
    "experiment_assignments": """
        customer_id bigint, experiment string, treatment int, segment string, pre_revenue double,
        pre_orders double, pre_sessions double, customer_tenure double""",
    "customer_outcomes": "customer_id bigint, event_date date, revenue double",
    "ad_clicks": """
        user_id string, channel string, click_time timestamp_ntz, conversion_time timestamp_ntz,
        revenue double, campaign_id bigint""",
    "campaign_days": """
        campaign_id bigint, report_date date, channel string, impressions bigint, clicks bigint,
        cost double, margin double""",
    "market_weeks": """
        market_id bigint, week_start date, tv_spend double, digital_spend double,
        social_spend double, search_spend double, sales double,
        media_plan struct<
            total_budget: double, margin_pct: int, sem_pct: int, social_pct: int,
            affiliate_pct: int, sem_roas: double, social_roas: double, affiliate_roas: double,
            display_roas: double>""",
    "reviews": """
        review_id bigint, stock_code string, posted_at timestamp_ntz, review string,
        rating double, reply string""",
}
