"""DuckDB reference SQL for the user account queries."""

from tickloom.plans import shared_sql as sql

USER_REGISTRATION = r"""
WITH parts AS (
    SELECT seq, user_name, trim(user_email, ' ') AS address, string_split(address, '@') AS part
    FROM api_requests WHERE route = 'register'
), asked AS (
    SELECT seq, user_name, CASE
        WHEN user_name IS NOT NULL AND NOT regexp_matches(address, '[\s\v]') AND len(part) = 2
            AND part[1] <> '' AND regexp_full_match(part[2], '[^.]+(\.[^.]+)+')
        THEN part[1] || '@' || lower(part[2]) END AS user_email
    FROM parts
), judged AS (
    SELECT *, CASE WHEN user_email IS NULL THEN 'INVALID'
        WHEN user_email IN (SELECT user_email FROM accounts)
            OR seq > min(seq) OVER (PARTITION BY user_email) THEN 'DUPLICATE'
        ELSE 'CREATED' END AS outcome
    FROM asked
)
SELECT seq, outcome, user_email, user_name, CASE WHEN outcome = 'CREATED'
    THEN (SELECT coalesce(max(user_id), 0) FROM accounts)
        + row_number() OVER (PARTITION BY outcome ORDER BY seq) END AS user_id
FROM judged"""

# Login attempts for registered emails, with the failure count and lockout state after each one.
ATTEMPT_STATES = """
WITH RECURSIVE attempts AS MATERIALIZED (
    SELECT seq, user_email, received_at, password_ok,
        row_number() OVER (PARTITION BY user_email ORDER BY received_at, seq) AS n
    FROM api_requests SEMI JOIN accounts USING (user_email) WHERE route = 'login'
), walk(user_email, n, seq, refused, failed, failures, first_failure_at, block_end) AS (
    SELECT user_email, 0::BIGINT, NULL::BIGINT, false, false, 0, NULL::TIMESTAMPTZ,
        NULL::TIMESTAMPTZ
    FROM accounts
    UNION ALL
    SELECT a.user_email, a.n, a.seq,
        coalesce(received_at < block_end, false) AS is_refused,
        NOT is_refused AND password_ok IS NOT TRUE AS is_failure,
        CASE WHEN NOT is_failure THEN failures
            WHEN failures < 5 AND received_at < first_failure_at + INTERVAL 5 MINUTE
            THEN failures + 1 ELSE 1 END AS reached,
        CASE WHEN is_failure AND reached = 1 THEN received_at ELSE first_failure_at END,
        CASE WHEN is_failure AND reached = 5 THEN received_at + INTERVAL 5 MINUTE ELSE block_end END
    FROM walk w JOIN attempts a ON a.user_email = w.user_email AND a.n = w.n + 1
)
FROM walk WHERE n > 0"""

LOGIN_LOCKOUTS = f"""
SELECT seq, r.user_email, received_at,
    CASE WHEN n IS NULL THEN 'UNKNOWN_USER' WHEN refused THEN 'REFUSED'
        WHEN NOT failed THEN 'SUCCESS' WHEN failures = 5 THEN 'LOCKED' ELSE 'FAILED' END AS outcome,
    CASE WHEN failed THEN failures END AS failure_no,
    CASE WHEN outcome IN ('LOCKED', 'REFUSED') THEN block_end END AS blocked_until
FROM api_requests r LEFT JOIN ({ATTEMPT_STATES}) USING (seq) WHERE route = 'login'"""

LOGIN_SESSIONS = f"""
WITH steps AS (
    SELECT seq, user_email, route, received_at, received_at + INTERVAL 30 MINUTE AS expiry,
        lead(received_at) OVER w AS next_at, lead(route) OVER w AS next_route
    FROM api_requests
    WHERE route = 'logout' OR seq IN (SELECT seq FROM ({LOGIN_LOCKOUTS}) WHERE outcome = 'SUCCESS')
    WINDOW w AS (PARTITION BY user_email ORDER BY received_at, seq)
)
SELECT seq, user_id, received_at AS started_at,
    CASE WHEN next_at < expiry THEN next_at ELSE expiry END AS ended_at,
    CASE WHEN next_at IS NULL OR next_at >= expiry THEN 'expired'
        WHEN next_route = 'login' THEN 'replaced' ELSE 'logout' END AS end_reason
FROM steps JOIN accounts USING (user_email) WHERE route = 'login'"""

USER_HOLDINGS = f"""
SELECT user_id, stock_symbol,
    coalesce(sum(matched_quantity) FILTER (side = 1), 0)::BIGINT AS bought,
    coalesce(sum(matched_quantity) FILTER (side = -1), 0)::BIGINT AS sold,
    bought - sold AS quantity,
    sum(matched_price * matched_quantity) FILTER (side = 1) / bought AS mean_price,
    sum(-side * matched_price * matched_quantity) AS cash_flow
FROM (
    SELECT *, unnest([buy_user_id, sell_user_id]) AS user_id, unnest([1, -1]) AS side
    FROM ({sql.VALID_TRADES}))
WHERE user_id IS NOT NULL GROUP BY 1, 2"""

ACCOUNT_VALUATION = f"""
WITH prices AS (
    SELECT stock_symbol, last(matched_price ORDER BY trade_timestamp, seq) AS last_price
    FROM ({sql.VALID_TRADES}) GROUP BY 1
)
SELECT a.user_id, coalesce(balance, 0) + coalesce(sum(cash_flow), 0) AS cash,
    coalesce(sum(quantity * last_price), 0) AS market_value, cash + market_value AS equity,
    count(*) FILTER (quantity <> 0) AS position_count
FROM accounts a
LEFT JOIN ({USER_HOLDINGS}) h ON h.user_id = a.user_id::VARCHAR
LEFT JOIN prices USING (stock_symbol)
GROUP BY a.user_id, balance"""

REALIZED_GAINS = f"""
WITH RECURSIVE legs AS MATERIALIZED (
    SELECT user_id, stock_symbol, {sql.market_date("trade_timestamp")} AS market_date,
        matched_price AS price, side * matched_quantity AS shares,
        row_number() OVER (PARTITION BY user_id, stock_symbol ORDER BY trade_timestamp, seq) AS n
    FROM (
        SELECT *, unnest([buy_user_id, sell_user_id]) AS user_id, unnest([1, -1]) AS side
        FROM ({sql.VALID_TRADES}) WHERE buy_user_id IS DISTINCT FROM sell_user_id)
    WHERE user_id IS NOT NULL
), walk(user_id, stock_symbol, market_date, n, held, mean, closed, gain) AS (
    SELECT user_id, stock_symbol, market_date, n, shares, price, 0::BIGINT, 0::DOUBLE
    FROM legs WHERE n = 1
    UNION ALL
    SELECT l.user_id, l.stock_symbol, l.market_date, l.n, held + shares,
        CASE WHEN sign(held) <> -sign(shares) THEN (held * mean + shares * price) / (held + shares)
            WHEN abs(shares) > abs(held) THEN price ELSE mean END,
        CASE WHEN sign(held) = -sign(shares) THEN least(abs(held), abs(shares)) ELSE 0 END AS shut,
        shut * sign(held) * (price - mean)
    FROM walk w
    JOIN legs l ON l.user_id = w.user_id AND l.stock_symbol = w.stock_symbol AND l.n = w.n + 1
)
SELECT user_id, stock_symbol, market_date, last(held ORDER BY n) AS quantity,
    CASE WHEN quantity <> 0 THEN last(mean ORDER BY n) END AS mean_price,
    sum(closed)::BIGINT AS closed_quantity, sum(gain) AS realized_gain
FROM walk GROUP BY 1, 2, 3"""
