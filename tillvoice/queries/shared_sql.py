"""DuckDB common table expressions (CTEs) and helpers shared by the reference SQL queries."""

from tillvoice.functions.stop_words import STOP_WORDS

_STOP_WORD_LIST = ", ".join("'" + word.replace("'", "''") + "'" for word in STOP_WORDS)

PLACEHOLDER_SCORED_CTE = """
scored AS (SELECT cid, coalesce(review_str <> '', false) AS positive_review FROM movie_review)"""


def behaviour_metrics_cte(
    cte_name: str = "metrics", purchases: str = "user_purchase"
) -> str:
    """Build the metrics CTE: per-customer totals over all (purchase line, scored review) pairs."""
    return f"""
{cte_name} AS (
    SELECT customer_id,
           sum(quantity::DECIMAL(19, 0) * unit_price)::DECIMAL(38, 3) AS amount_spent,
           count(*) FILTER (positive_review) AS num_positive_reviews,
           count(*) AS num_reviews
    FROM {purchases} JOIN scored ON customer_id = cid
    GROUP BY customer_id)"""


PURCHASE_LINES_CTE = """
lines AS (SELECT *, quantity::DECIMAL(19, 0) * unit_price AS amount FROM user_purchase)"""

BUYER_TOTALS_CTE = f"""{PURCHASE_LINES_CTE},
buyers AS (SELECT customer_id, count(*) AS lines, sum(amount) AS spend FROM lines GROUP BY 1)"""

REVIEWER_TOTALS_CTE = """
authors AS (
    SELECT cid AS customer_id, count(*) AS reviews, count(*) FILTER (positive_review) AS positives
    FROM scored GROUP BY 1)"""


def tokens(source_table: str = "movie_review", prefix: str = "") -> str:
    """Build the ``tokens`` and ``terms`` CTEs for ``source_table``, keyed by ``review_id``."""
    return rf"""
{prefix}spaced AS (
    SELECT review_id, rtrim(regexp_replace(lower(review_str), '[\x09-\x0D]', ' ', 'g'), ' ') AS text
    FROM {source_table}),
{prefix}tokens AS (
    SELECT review_id, (generate_subscripts(pieces, 1) - 1)::INT AS pos, unnest(pieces) AS token
    FROM (SELECT review_id, string_split(text, ' ') AS pieces
          FROM {prefix}spaced WHERE text <> '')),
{prefix}terms AS (
    SELECT review_id, pos, token AS term FROM {prefix}tokens
    WHERE token NOT IN ({_STOP_WORD_LIST}))"""


def _multiply_uint32(expr: str, factor: int) -> str:
    return f"(({expr})::UBIGINT * {factor}::UBIGINT % 4294967296)::BIGINT"


def _rotate_left_uint32(expr: str, bits: int) -> str:
    return f"(((({expr}) << {bits}) | (({expr}) >> {32 - bits})) % 4294967296)"


def term_hashes_cte(terms_table: str = "terms") -> str:
    """Build the ``hashes`` CTE: signed MurmurHash3 (x86, 32-bit, seed 42) of each distinct term."""
    block_expr = " + ".join(
        f"('0x' || substr(bytes, 8 * i + {2 * byte_index + 1}, 2))::BIGINT * {256**byte_index}"
        for byte_index in range(4)
    )
    mix_block_expr = _multiply_uint32(
        _rotate_left_uint32(_multiply_uint32("k", 0xCC9E2D51), 15), 0x1B873593
    )
    mix_hash_expr = (
        f"({_rotate_left_uint32('xor(h, k)', 13)} * 5 + {0xE6546B64}) % 4294967296"
    )
    return f"""
encoded AS (
    SELECT DISTINCT term, strlen(term) AS n, hex(encode(term)) || '00000000' AS bytes FROM {terms_table}),
blocks AS (
    SELECT term, n, [{mix_block_expr} FOR k IN [{block_expr} FOR i IN range(n // 4 + 1)]] AS ks FROM encoded),
folded AS (
    SELECT term,
           xor(xor(list_reduce([42::BIGINT] || ks[:-2], lambda h, k: {mix_hash_expr}), ks[-1]), n) AS h
    FROM blocks),
stirred AS (SELECT term, {_multiply_uint32("xor(h, h >> 16)", 0x85EBCA6B)} AS h FROM folded),
shaken AS (SELECT term, {_multiply_uint32("xor(h, h >> 13)", 0xC2B2AE35)} AS h FROM stirred),
hashes AS (
    SELECT term, (xor(h, h >> 16) + 2147483648) % 4294967296 - 2147483648 AS h FROM shaken)"""


def bucket_counts_cte(num_buckets: int, prefix: str = "") -> str:
    """Build the ``counts`` CTE: term frequency per review and hash bucket."""
    return f"""
{prefix}counts AS (
    SELECT review_id, ((h % {num_buckets} + {num_buckets}) % {num_buckets})::INT AS bucket, count(*) AS term_count
    FROM {prefix}terms JOIN hashes USING (term) GROUP BY ALL)"""


def bucket_idf_cte(num_buckets: int) -> str:
    """Build the ``idf`` CTE: the document frequency and IDF weight of every hash bucket."""
    return f"""
idf AS (
    SELECT bucket::INT AS bucket, count(review_id) AS doc_freq, num_docs,
           ln((num_docs + 1) / (doc_freq + 1)) AS idf
    FROM range({num_buckets}) AS buckets(bucket) LEFT JOIN counts USING (bucket),
         (SELECT count(*) AS num_docs FROM movie_review WHERE review_str <> '')
    GROUP BY bucket, num_docs)"""


LEXICON_SCORED_CTE = f"""{tokens()},
scored AS (
    SELECT review_id, cid, coalesce(sum(weight), 0)::BIGINT AS score, score > 0 AS positive_review
    FROM movie_review LEFT JOIN tokens USING (review_id) LEFT JOIN sentiment_term ON token = term
    GROUP BY review_id, cid)"""

LABELLED_REVIEWS_CTE = """
labelled AS (
    SELECT review_id, avg(is_positive::INT) > 0.5 AS hand_label
    FROM movie_review JOIN review_label USING (review_id)
    WHERE review_str <> ''
    GROUP BY review_id HAVING avg(is_positive::INT) <> 0.5)"""

LATEST_UPLOADS_CTE = """
current_files AS (
    SELECT * FROM review_upload
    QUALIFY row_number() OVER (
        PARTITION BY object_key ORDER BY uploaded_at DESC, upload_id DESC) = 1)"""


def unquote_csv_field(field: str) -> str:
    """Build a SQL expression that unquotes a CSV field and converts empty values to null."""
    unquoted_expr = f"""replace({field}[2:-2], '""', '"')"""
    return f"""nullif(CASE WHEN {field} LIKE '"%' THEN {unquoted_expr} ELSE {field} END, '')"""


_UPLOAD_FIELD_PATTERN = r'(?:"(?:[^"]|"")*"|[^,\r\n]*)'

UPLOADED_REVIEWS_CTE = rf"""{LATEST_UPLOADS_CTE},
records AS (
    SELECT upload_id, object_key, unnest([
        record FOR record IN regexp_extract_all(csv_text, '{_UPLOAD_FIELD_PATTERN}(?:,{_UPLOAD_FIELD_PATTERN})*')
        IF record <> ''][2:]) AS record
    FROM current_files),
record_fields AS (
    SELECT upload_id, object_key,
           [{unquote_csv_field("f")}
            FOR f IN regexp_extract_all(record || ',', '({_UPLOAD_FIELD_PATTERN}),', 1)] AS v
    FROM records),
uploaded AS MATERIALIZED (
    SELECT row_number() OVER () AS review_id, upload_id, object_key, v[2] AS review_str,
           CASE WHEN regexp_full_match(v[1], '[+-]?\d+') THEN TRY_CAST(v[1] AS BIGINT) END AS cid
    FROM record_fields)"""

_LINE_FIELD_PATTERN = r'(?:"(?:[^"]|"")*"|[^",]*)'

VALIDATED_LINES_CTE = rf"""
line_fields AS (
    SELECT *, regexp_full_match(line_text, '{_LINE_FIELD_PATTERN}(?:,{_LINE_FIELD_PATTERN}){{7}}') AS is_sound,
           [{unquote_csv_field("f")}
            FOR f IN regexp_extract_all(line_text || ',', '({_LINE_FIELD_PATTERN}),', 1)] AS v
    FROM retail_csv WHERE line_no <> 1),
typed_lines AS (
    SELECT *, v[1] AS invoice_number, v[2] AS stock_code, v[3] AS detail,
           CASE WHEN regexp_full_match(v[4], '[+-]?\d+') THEN TRY_CAST(v[4] AS INT) END AS quantity,
           CASE WHEN TRY_CAST(v[5] AS TIMESTAMP_S)::VARCHAR = v[5]
                THEN TRY_CAST(v[5] AS TIMESTAMP) END AS invoice_date,
           CASE WHEN regexp_full_match(v[6], '[+-]?(\d+\.?\d*|\.\d+)')
                THEN TRY_CAST(TRY_CAST(v[6] AS DECIMAL(30, 3)) AS DECIMAL(8, 3)) END AS unit_price,
           CASE WHEN regexp_full_match(v[7], '[+-]?\d+')
                THEN TRY_CAST(v[7] AS BIGINT) END AS customer_id,
           v[8] AS country
    FROM line_fields),
checked AS (
    SELECT * EXCLUDE (v, is_sound),
           CASE WHEN NOT is_sound THEN 'fields'
                WHEN length(invoice_number) > 10 THEN 'invoice_number'
                WHEN length(stock_code) > 20 THEN 'stock_code'
                WHEN length(detail) > 1000 THEN 'detail'
                WHEN v[4] IS NOT NULL AND quantity IS NULL THEN 'quantity'
                WHEN v[5] IS NOT NULL AND invoice_date IS NULL THEN 'invoice_date'
                WHEN v[6] IS NOT NULL AND unit_price IS NULL THEN 'unit_price'
                WHEN v[7] IS NOT NULL AND customer_id IS NULL THEN 'customer_id'
                WHEN length(country) > 20 THEN 'country' END AS reason
    FROM typed_lines)"""

MERGED_PURCHASES_CTE = """
merged AS (
    SELECT * FROM (FROM user_purchase UNION ALL BY NAME FROM purchase_delivery)
    QUALIFY invoice_number IS NULL
         OR ds IS NOT DISTINCT FROM max(ds) OVER (PARTITION BY invoice_number))"""


def correlation(x: str, y: str) -> str:
    """Build a Pearson correlation expression that is null if either column is constant."""
    return (
        f"CASE WHEN min({x}) < max({x}) AND min({y}) < max({y}) THEN corr({x}, {y}) END"
    )
