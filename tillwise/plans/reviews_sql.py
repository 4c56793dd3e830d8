"""DuckDB SQL equivalents of the queries in `tillwise.plans.reviews`."""

from tillwise.plans.marketing_sql import histogram_sql

RATING_HISTOGRAM = histogram_sql(
    "SELECT DISTINCT review_id, rating AS x FROM reviews", 10
)

KEYWORD_LABELS = """
SELECT review_id,
       CASE WHEN failed THEN 'Error'
            WHEN regexp_matches(text, 'awful|poor|let me down') THEN 'Negative'
            WHEN regexp_matches(text, 'lovely|great|full marks') THEN 'Positive'
            ELSE 'Neutral' END AS sentiment,
       IF(failed, 'Parsing failed', coalesce(array_to_string(found[1:3], ', '), '')) AS topics
FROM (
    SELECT DISTINCT review_id, coalesce(replace(review, ' ', ''), '') = '' AS failed,
           translate(review, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text,
           [t FOR t IN ['delivery', 'price', 'quality', 'packaging', 'support'] IF contains(text, t)]
               AS found
    FROM reviews)
"""

_LABELLED = """
SELECT review_id, review, rating,
       CASE WHEN NOT usable THEN 'Error'
            WHEN NOT json_exists(doc, '$.sentiment') THEN 'Unknown'
            WHEN json_type(doc, '$.sentiment') = 'VARCHAR' THEN doc ->> '$.sentiment' END AS sentiment,
       IF(usable, coalesce(array_to_string(doc ->> '$.topics[*]', ', '), ''), 'Parsing failed')
           AS topics
FROM (
    SELECT DISTINCT *, IF(json_valid(reply), reply, 'null')::JSON AS doc,
           json_type(doc) = 'OBJECT' AND (NOT json_exists(doc, '$.topics') OR (
               json_type(doc, '$.topics') = 'ARRAY'
               AND list_has_all(['VARCHAR'], json_type(doc, '$.topics[*]')))) AS usable
    FROM reviews)
"""

PARSED_REPLIES = f"SELECT review_id, sentiment, topics FROM ({_LABELLED})"

FILTERED_REVIEWS = f"""
SELECT review_id, nullif(review, '') AS review, IF(isnan(rating), NULL, rating) AS rating, sentiment, topics
FROM ({_LABELLED})
WHERE sentiment IN ('Negative', 'Neutral') AND (contains(topics, 'delivery') OR contains(topics, 'c++'))
"""

REVIEW_VOCABULARY = f"""
WITH labelled AS ({_LABELLED})
SELECT kind, term, count(DISTINCT review_id) AS review_count
FROM (SELECT review_id, 'sentiment' AS kind, sentiment AS term FROM labelled
      UNION ALL SELECT review_id, 'topic', unnest(string_split(topics, ', ')) FROM labelled)
WHERE term IS NOT NULL GROUP BY ALL
"""

SENTIMENT_DISTRIBUTION = f"""
SELECT sentiment, count(*) AS review_count,
       row_number() OVER (ORDER BY count(*) DESC, sentiment)::INT AS rank
FROM ({_LABELLED}) WHERE sentiment IS NOT NULL GROUP BY sentiment
"""

TOPIC_FREQUENCIES = rf"""
SELECT word, count(*) AS occurrences, row_number() OVER (ORDER BY count(*) DESC, word)::INT AS rank
FROM (SELECT lower(unnest(regexp_extract_all(topics, '[\pL\p{{Nd}}]+'))) AS word FROM ({_LABELLED}))
GROUP BY word QUALIFY rank <= 200
"""
