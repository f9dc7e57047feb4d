"""Reference SQL (DuckDB dialect) for the standard runs, used to test them.

Each constant computes what one standard run of :mod:`lapse.plans.runs`
returns, straight from the raw tables registered as views named
``point_transactions``, ``customers`` and ``product_lines``.  The SQL uses
plain range joins between a date series and the clean log, so it shares no
logic with the Spark plans it checks.  Ratios are rounded half up with the
integer rule ``(200 n + m) // (2 m) / 100``.
"""

from __future__ import annotations

CLEAN = """clean AS (
  SELECT txn_id, min(customer_id) AS customer_id, min(ts) AS ts, min(points) AS points,
         min(loaded_at) AS first_loaded_at, CAST(min(ts) AS DATE) AS tx_date
  FROM point_transactions
  WHERE txn_id IS NOT NULL AND customer_id IS NOT NULL AND ts IS NOT NULL
  GROUP BY txn_id)"""

CURRENT_CUSTOMERS = """cur AS (
  SELECT customer_id, arg_max_null(has_email, updated_at) AS has_email,
         max(created_at) FILTER (WHERE updated_at = mx) AS created_at, max(updated_at) AS updated_at,
         count(DISTINCT updated_at) AS versions
  FROM (SELECT *, max(updated_at) OVER (PARTITION BY customer_id) AS mx FROM customers
        WHERE customer_id IS NOT NULL)
  GROUP BY customer_id)"""


def dates(start: str, stop: str, name: str = "dates") -> str:
    return (f"{name} AS (SELECT CAST(d AS DATE) AS as_of FROM generate_series(DATE '{start}', "
            f"DATE '{stop}', INTERVAL 1 DAY) t(d))")


def in_window(days: int, ts: str = "c.ts", as_of: str = "d.as_of") -> str:
    return (f"{ts} >= CAST({as_of} - INTERVAL {days} DAY AS TIMESTAMP) "
            f"AND {ts} < CAST({as_of} AS TIMESTAMP)")


def half_up(n: str, m: str) -> str:
    return (f"CASE WHEN ({m}) = 0 THEN NULL ELSE "
            f"CAST(((200 * CAST({n} AS HUGEINT) + ({m})) // (2 * ({m}))) AS DOUBLE) / 100 END")


def lower_ascii(x: str) -> str:
    return f"translate({x}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"


def general_sql(start: str, stop: str, history: str = "as_of") -> str:
    hist_cond = "c.ts < CAST(d.as_of AS TIMESTAMP)" if history == "as_of" else "TRUE"
    return f"""WITH {CLEAN}, {dates(start, stop)},
win AS (
  SELECT d.as_of, c.customer_id,
         CAST(d.as_of - max(CAST(c.ts AS DATE)) AS INTEGER) AS recency_days,
         CAST(count(DISTINCT CAST(c.ts AS DATE)) AS BIGINT) AS frequency_days,
         CAST(coalesce(sum(CASE WHEN c.points > 0 THEN c.points END), 0) AS BIGINT) AS monetary_points
  FROM dates d JOIN clean c ON {in_window(21)}
  GROUP BY 1, 2),
hist AS (
  SELECT w.as_of, w.customer_id, min(CAST(c.ts AS DATE)) AS first_day, count(*) AS n_tx,
         count(DISTINCT CAST(c.ts AS DATE)) AS n_days,
         coalesce(sum(CASE WHEN c.points > 0 THEN c.points END), 0) AS pos
  FROM win w JOIN clean c ON c.customer_id = w.customer_id
  JOIN dates d ON d.as_of = w.as_of AND {hist_cond}
  GROUP BY 1, 2)
SELECT w.as_of, w.customer_id, w.recency_days, w.frequency_days, w.monetary_points,
       CAST(w.as_of - h.first_day AS INTEGER) AS tenure_days,
       CAST(h.n_tx // h.n_days AS BIGINT) AS txns_per_day,
       CAST(h.pos AS DOUBLE) / h.n_days AS points_per_day
FROM win w JOIN hist h USING (as_of, customer_id)"""


def points_sql(start: str, stop: str) -> str:
    cols = []
    for w in (21, 14, 7):
        cols.append(f"CAST(coalesce(sum(CASE WHEN {in_window(w)} AND c.points > 0 THEN c.points END), 0)"
                    f" AS BIGINT) AS earned_{w}")
    for w in (21, 14, 7):
        cols.append(f"CAST(coalesce(sum(CASE WHEN {in_window(w)} AND c.points < 0 THEN c.points END), 0)"
                    f" AS BIGINT) AS redeemed_{w}")
    return f"""WITH {CLEAN}, {dates(start, stop)}
SELECT d.as_of, c.customer_id, {', '.join(cols)}
FROM dates d JOIN clean c ON {in_window(21)}
GROUP BY 1, 2"""


def transaction_sql(start: str, stop: str, history: str = "as_of") -> str:
    hist_cond = "c.ts < CAST(w.as_of AS TIMESTAMP)" if history == "as_of" else "TRUE"
    counts = [f"CAST(count(CASE WHEN {in_window(w)} THEN 1 END) AS BIGINT) AS txns_{w}"
              for w in (21, 14, 7)]
    counts += [f"CAST(count(DISTINCT CASE WHEN {in_window(w)} THEN CAST(c.ts AS DATE) END) AS BIGINT)"
               f" AS active_days_{w}" for w in (21, 14, 7)]
    return f"""WITH {CLEAN}, {dates(start, stop)},
win AS (
  SELECT d.as_of, c.customer_id, {', '.join(counts)}
  FROM dates d JOIN clean c ON {in_window(21)}
  GROUP BY 1, 2),
gaps AS (
  SELECT w.as_of, w.customer_id,
         CAST(max(CAST(c.ts AS DATE)) - min(CAST(c.ts AS DATE)) AS BIGINT) AS span,
         count(DISTINCT CAST(c.ts AS DATE)) - 1 AS n
  FROM win w JOIN clean c ON c.customer_id = w.customer_id AND {hist_cond}
  GROUP BY 1, 2)
SELECT w.*, {half_up('g.span', 'g.n')} AS mean_gap_days
FROM win w JOIN gaps g USING (as_of, customer_id)"""


CATEGORIES = {"chat": "chatmessage", "reward": "resgatar ponei", "checkin": "lista de presen",
              "streak": "presença streak"}


def product_sql(start: str, stop: str) -> str:
    sums = {c: f"sum(CASE WHEN contains({lower_ascii('l.product')}, '{p}') THEN c.points ELSE 0 END)"
            for c, p in CATEGORIES.items()}
    shares = [f"{half_up(s, 'sum(c.points)')} AS share_{c}" for c, s in sums.items()]
    return f"""WITH {CLEAN}, {dates(start, stop)}
SELECT d.as_of, c.customer_id, {', '.join(shares)},
       {half_up(sums['chat'], 'count(DISTINCT CAST(c.ts AS DATE))')} AS chat_points_per_day
FROM dates d JOIN clean c ON {in_window(21)} AND c.points >= 0
LEFT JOIN product_lines l ON l.txn_id = c.txn_id
GROUP BY 1, 2"""


RFM_SNAPSHOT = f"""WITH {CLEAN}, {dates('2024-06-01', '2024-06-01')}
SELECT d.as_of, c.customer_id,
       CAST(d.as_of - max(CAST(c.ts AS DATE)) AS INTEGER) AS recency_days,
       CAST(count(DISTINCT CAST(c.ts AS DATE)) AS BIGINT) AS frequency_days,
       CAST(coalesce(sum(CASE WHEN c.points > 0 THEN c.points END), 0) AS BIGINT) AS monetary_points
FROM dates d JOIN clean c ON {in_window(21)}
GROUP BY 1, 2"""

GENERAL_FEATURES_JUNE = general_sql("2024-06-01", "2024-06-30")
POINTS_FEATURES_JUNE = points_sql("2024-06-01", "2024-06-30")
PRODUCT_FEATURES_JUNE = product_sql("2024-06-01", "2024-06-30")
TRANSACTION_FEATURES_JUNE = transaction_sql("2024-06-01", "2024-06-30")
GENERAL_FEATURES_FULL_HISTORY_JUNE = general_sql("2024-06-01", "2024-06-30", "full")
TRANSACTION_FEATURES_FULL_HISTORY_JUNE = transaction_sql("2024-06-01", "2024-06-30", "full")

CLEAN_LOG = f"WITH {CLEAN} SELECT * FROM clean"

QUARANTINED_ROWS = """SELECT txn_id, customer_id, ts, points, loaded_at,
       CASE WHEN txn_id IS NULL THEN 'null_txn_id' WHEN customer_id IS NULL THEN 'null_customer_id'
            ELSE 'null_ts' END AS reason
FROM point_transactions
WHERE txn_id IS NULL OR customer_id IS NULL OR ts IS NULL"""

CURRENT_CUSTOMER_VERSIONS = f"WITH {CURRENT_CUSTOMERS} SELECT * FROM cur"

TRANSACTIONS_WITH_EMAIL = f"""WITH {CLEAN}, {CURRENT_CUSTOMERS}
SELECT c.txn_id, c.customer_id, c.ts, c.points, cur.has_email
FROM clean c LEFT JOIN cur USING (customer_id)"""

TRANSACTIONS_WITH_PRODUCT_LINES = f"""WITH {CLEAN}
SELECT c.txn_id, c.customer_id, c.ts, c.points, l.line_id, l.product, l.qty
FROM clean c LEFT JOIN product_lines l ON l.txn_id = c.txn_id"""

ORPHAN_LINES = f"""WITH {CLEAN}
SELECT l.line_id, l.txn_id, l.product, l.qty,
       CASE WHEN NOT EXISTS (SELECT 1 FROM point_transactions p WHERE p.txn_id = l.txn_id)
            THEN 'unknown_txn' ELSE 'invalid_txn' END AS reason
FROM product_lines l
WHERE NOT EXISTS (SELECT 1 FROM clean c WHERE c.txn_id = l.txn_id)"""

DAILY_ROWS = f"""WITH {CLEAN}
SELECT customer_id, CAST(ts AS DATE) AS event_day, CAST(count(*) AS BIGINT) AS txns,
       CAST(coalesce(sum(CASE WHEN points > 0 THEN points END), 0) AS BIGINT) AS earned,
       CAST(coalesce(sum(CASE WHEN points < 0 THEN points END), 0) AS BIGINT) AS redeemed,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM clean GROUP BY 1, 2"""

ACTIVE_DAY_GAPS = f"""WITH {CLEAN},
days AS (SELECT DISTINCT customer_id, CAST(ts AS DATE) AS event_day FROM clean)
SELECT customer_id, event_day,
       lag(event_day) OVER (PARTITION BY customer_id ORDER BY event_day) AS previous_day,
       CAST(event_day - lag(event_day) OVER (PARTITION BY customer_id ORDER BY event_day) AS INTEGER)
         AS gap_days
FROM days"""

FILL_GAP_JUNE_FIRST = f"""WITH t AS ({transaction_sql('2024-06-01', '2024-06-01')})
SELECT as_of, customer_id, coalesce(mean_gap_days, -1.0) AS mean_gap_days,
       CAST(mean_gap_days IS NOT NULL AS INTEGER) AS is_repeat
FROM t"""

DAILY_DASHBOARD = f"""WITH {CLEAN},
firsts AS (SELECT customer_id, min(CAST(ts AS DATE)) AS d FROM clean GROUP BY 1)
SELECT CAST(c.ts AS DATE) AS event_day,
       CAST(count(DISTINCT c.customer_id) AS BIGINT) AS active_customers,
       CAST(count(DISTINCT CASE WHEN f.d = CAST(c.ts AS DATE) THEN c.customer_id END) AS BIGINT)
         AS new_customers,
       CAST(count(*) AS BIGINT) AS txns,
       CAST(coalesce(sum(CASE WHEN c.points > 0 THEN c.points END), 0) AS BIGINT) AS earned,
       CAST(coalesce(sum(CASE WHEN c.points < 0 THEN c.points END), 0) AS BIGINT) AS redeemed
FROM clean c JOIN firsts f USING (customer_id)
GROUP BY 1"""

DAILY_DASHBOARD_STREAMED = f"""WITH {CLEAN}
SELECT CAST(ts AS DATE) AS event_day, CAST(count(DISTINCT customer_id) AS BIGINT) AS active_customers,
       CAST(count(*) AS BIGINT) AS txns,
       CAST(coalesce(sum(CASE WHEN points > 0 THEN points END), 0) AS BIGINT) AS earned,
       CAST(coalesce(sum(CASE WHEN points < 0 THEN points END), 0) AS BIGINT) AS redeemed
FROM clean GROUP BY 1"""

COHORT_RETENTION = f"""WITH {CLEAN},
m AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', ts) AS DATE) AS month FROM clean),
coh AS (SELECT customer_id, min(month) AS cohort_month FROM m GROUP BY 1),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM coh GROUP BY 1),
last AS (SELECT max(month) AS last_month FROM m),
grid AS (
  SELECT s.cohort_month, s.cohort_size, CAST(k AS INTEGER) AS month_offset
  FROM sizes s, last,
       generate_series(0, CAST(date_diff('month', s.cohort_month, last.last_month) AS BIGINT)) g(k)),
act AS (
  SELECT coh.cohort_month, CAST(date_diff('month', coh.cohort_month, m.month) AS INTEGER) AS month_offset,
         count(*) AS active
  FROM m JOIN coh USING (customer_id) GROUP BY 1, 2)
SELECT g.cohort_month, g.month_offset, CAST(g.cohort_size AS BIGINT) AS cohort_size,
       CAST(coalesce(a.active, 0) AS BIGINT) AS active,
       coalesce(a.active, 0) / g.cohort_size AS retention
FROM grid g LEFT JOIN act a USING (cohort_month, month_offset)"""

ACTIVITY_EPISODES = f"""WITH {CLEAN},
days AS (SELECT customer_id, CAST(ts AS DATE) AS d, count(*) AS n FROM clean GROUP BY 1, 2),
marked AS (
  SELECT *, CASE WHEN lag(d) OVER w IS NULL OR d - lag(d) OVER w > 21 THEN 1 ELSE 0 END AS s
  FROM days WINDOW w AS (PARTITION BY customer_id ORDER BY d)),
numbered AS (SELECT *, sum(s) OVER (PARTITION BY customer_id ORDER BY d) AS ep FROM marked),
last AS (SELECT max(CAST(ts AS DATE)) AS last_day FROM clean)
SELECT customer_id, CAST(ep AS INTEGER) AS episode_no, min(d) AS start_day, max(d) AS end_day,
       CAST(count(*) AS BIGINT) AS active_days, CAST(sum(n) AS BIGINT) AS txns,
       CAST(max(d) + INTERVAL 21 DAY <= max(last.last_day) AS INTEGER) AS ended
FROM numbered, last GROUP BY customer_id, ep"""

POINTS_BALANCE_JULY_FIRST = f"""WITH {CLEAN}
SELECT customer_id,
       CAST(coalesce(sum(CASE WHEN points > 0 THEN points END), 0) AS BIGINT) AS earned,
       CAST(coalesce(sum(CASE WHEN points < 0 THEN points END), 0) AS BIGINT) AS redeemed,
       CAST(coalesce(sum(CASE WHEN points > 0 THEN points END), 0)
            + coalesce(sum(CASE WHEN points < 0 THEN points END), 0) AS BIGINT) AS balance,
       max(ts) AS last_ts
FROM clean WHERE ts < TIMESTAMP '2024-07-01 00:00:00' GROUP BY 1"""

_CATEGORY_ROWS = " UNION ALL ".join(
    f"SELECT '{c}' AS category, '{p}' AS pattern" for c, p in CATEGORIES.items())

CATEGORY_POINTS_DAILY = f"""WITH {CLEAN},
cats AS ({_CATEGORY_ROWS}),
pairs AS (SELECT CAST(c.ts AS DATE) AS event_day, c.points, l.line_id,
                 {lower_ascii('l.product')} AS folded
          FROM clean c JOIN product_lines l ON l.txn_id = c.txn_id),
tagged AS (
  SELECT p.event_day, p.points, cats.category FROM pairs p JOIN cats ON contains(p.folded, cats.pattern)
  UNION ALL
  SELECT p.event_day, p.points, 'other' FROM pairs p
  WHERE NOT EXISTS (SELECT 1 FROM cats WHERE contains(p.folded, cats.pattern)) OR p.folded IS NULL)
SELECT event_day, category, CAST(count(*) AS BIGINT) AS n_lines,
       CAST(coalesce(sum(points), 0) AS BIGINT) AS points
FROM tagged GROUP BY 1, 2"""

MONTH_STARTS = ("month_starts AS (SELECT CAST(d AS DATE) AS as_of FROM generate_series("
                "DATE '2024-02-01', DATE '2024-09-01', INTERVAL 1 MONTH) t(d))")

CHURN_RATE_BY_MONTH = f"""WITH {CLEAN}, {MONTH_STARTS},
act AS (SELECT DISTINCT d.as_of, c.customer_id FROM month_starts d JOIN clean c ON {in_window(21)}),
lab AS (
  SELECT a.as_of, a.customer_id,
         NOT EXISTS (SELECT 1 FROM clean c WHERE c.customer_id = a.customer_id
                     AND c.ts >= CAST(a.as_of AS TIMESTAMP)
                     AND c.ts < CAST(a.as_of + INTERVAL 21 DAY AS TIMESTAMP)) AS churned
  FROM act a)
SELECT m.as_of, CAST(count(l.customer_id) AS BIGINT) AS active,
       CAST(count(CASE WHEN l.churned THEN 1 END) AS BIGINT) AS churned,
       CASE WHEN count(l.customer_id) = 0 THEN NULL
            ELSE count(CASE WHEN l.churned THEN 1 END) / count(l.customer_id) END AS churn_rate
FROM month_starts m LEFT JOIN lab l USING (as_of) GROUP BY 1"""

COHORT_KEYS = f"""WITH {CLEAN}, {dates('2024-01-01', '2024-09-10')}
SELECT DISTINCT d.as_of, c.customer_id
FROM dates d JOIN clean c ON {in_window(21)}
WHERE (day(d.as_of) = 1 AND d.as_of < DATE '2024-06-10') OR d.as_of = DATE '2024-07-22'"""


def _training_sql() -> str:
    cohort = ("cohort AS (SELECT CAST(d AS DATE) AS as_of FROM generate_series(DATE '2024-01-01', "
              "DATE '2024-07-22', INTERVAL 1 DAY) t(d) WHERE (day(CAST(d AS DATE)) = 1 "
              "AND CAST(d AS DATE) < DATE '2024-06-10') OR CAST(d AS DATE) = DATE '2024-07-22')")
    g = general_sql("2024-01-01", "2024-07-22").replace(
        dates("2024-01-01", "2024-07-22"), cohort.replace("cohort AS", "dates AS"))
    p = points_sql("2024-01-01", "2024-07-22").replace(
        dates("2024-01-01", "2024-07-22"), cohort.replace("cohort AS", "dates AS"))
    pr = product_sql("2024-01-01", "2024-07-22").replace(
        dates("2024-01-01", "2024-07-22"), cohort.replace("cohort AS", "dates AS"))
    t = transaction_sql("2024-01-01", "2024-07-22").replace(
        dates("2024-01-01", "2024-07-22"), cohort.replace("cohort AS", "dates AS"))
    return f"""WITH {CLEAN}, g AS ({g}), p AS ({p}), pr AS ({pr}), t AS ({t}),
lab AS (
  SELECT g.as_of, g.customer_id,
         CAST(NOT EXISTS (SELECT 1 FROM clean c WHERE c.customer_id = g.customer_id
                          AND c.ts >= CAST(g.as_of AS TIMESTAMP)
                          AND c.ts < CAST(g.as_of + INTERVAL 21 DAY AS TIMESTAMP)) AS INTEGER) AS churned
  FROM g)
SELECT g.as_of, g.customer_id, lab.churned,
       g.recency_days, g.frequency_days, g.monetary_points, g.tenure_days, g.txns_per_day,
       g.points_per_day,
       p.earned_21, p.earned_14, p.earned_7, p.redeemed_21, p.redeemed_14, p.redeemed_7,
       pr.share_chat, pr.share_reward, pr.share_checkin, pr.share_streak, pr.chat_points_per_day,
       t.txns_21, t.txns_14, t.txns_7, t.active_days_21, t.active_days_14, t.active_days_7,
       coalesce(t.mean_gap_days, -1.0) AS mean_gap_days,
       CAST(t.mean_gap_days IS NOT NULL AS INTEGER) AS is_repeat
FROM g JOIN lab USING (as_of, customer_id) JOIN p USING (as_of, customer_id)
LEFT JOIN pr USING (as_of, customer_id) JOIN t USING (as_of, customer_id)"""


TRAINING_TABLE = _training_sql()

SCORED_SET = f"""tr AS ({TRAINING_TABLE}),
s AS (
  SELECT as_of, customer_id,
         CASE WHEN as_of = (SELECT max(as_of) FROM tr) THEN 'oot' ELSE 'dev' END AS split,
         churned AS label,
         CAST(recency_days + (40 // active_days_21) AS DOUBLE) / 62 AS score
  FROM tr)"""

CLASSIFICATION_METRICS = f"""WITH {SCORED_SET},
c AS (SELECT split, count(*) AS n,
             count(CASE WHEN score > 0.5 AND label = 1 THEN 1 END) AS tp,
             count(CASE WHEN score > 0.5 AND label = 0 THEN 1 END) AS fp,
             count(CASE WHEN score <= 0.5 AND label = 1 THEN 1 END) AS fn,
             count(CASE WHEN score <= 0.5 AND label = 0 THEN 1 END) AS tn
      FROM s GROUP BY 1)
SELECT split, CAST(n AS BIGINT) AS n_rows, (tp + tn) / n AS accuracy,
       CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
       CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall
FROM c"""

CONFUSION_MATRIX = f"""WITH {SCORED_SET},
cells AS (SELECT DISTINCT split, a.actual, p.predicted FROM s,
          (VALUES (0), (1)) a(actual), (VALUES (0), (1)) p(predicted))
SELECT cells.split, cells.actual, cells.predicted,
       CAST(count(s.split) AS BIGINT) AS n_rows
FROM cells LEFT JOIN s ON s.split = cells.split AND s.label = cells.actual
  AND CAST(s.score > 0.5 AS INTEGER) = cells.predicted
GROUP BY 1, 2, 3"""

CURVE_BASE = f"""{SCORED_SET},
tot AS (SELECT split, count(CASE WHEN label = 1 THEN 1 END) AS P,
               count(CASE WHEN label = 0 THEN 1 END) AS N FROM s GROUP BY 1),
pts AS (SELECT DISTINCT split, score FROM s),
cur AS (
  SELECT pts.split, pts.score, tot.P, tot.N,
         (SELECT count(*) FROM s x WHERE x.split = pts.split AND x.score >= pts.score AND x.label = 1) AS tp,
         (SELECT count(*) FROM s x WHERE x.split = pts.split AND x.score >= pts.score AND x.label = 0) AS fp,
         (SELECT count(*) FROM s x WHERE x.split = pts.split AND x.score <= pts.score AND x.label = 1) AS le1,
         (SELECT count(*) FROM s x WHERE x.split = pts.split AND x.score <= pts.score AND x.label = 0) AS le0
  FROM pts JOIN tot USING (split))"""

PR_POINTS = """SELECT split, score AS threshold, CAST(tp AS BIGINT) AS tp, CAST(fp AS BIGINT) AS fp,
       tp / (tp + fp) AS precision, CASE WHEN P = 0 THEN NULL ELSE tp / P END AS recall,
       2.0 * tp / (tp + fp + P) AS f1
FROM cur"""

PRECISION_RECALL_CURVE = f"WITH {CURVE_BASE}\n{PR_POINTS}"

BEST_F1_CTES = f"""{CURVE_BASE}, pr AS ({PR_POINTS}),
ranked AS (SELECT *, row_number() OVER (PARTITION BY split ORDER BY f1 DESC, threshold ASC) AS r FROM pr),
best AS (SELECT split, threshold, precision, recall, f1 FROM ranked WHERE r = 1)"""

BEST_F1 = f"WITH {BEST_F1_CTES}\nSELECT * FROM best"

ROC_AUC = f"""WITH {SCORED_SET}
SELECT split,
       CASE WHEN count(CASE WHEN label = 1 THEN 1 END) = 0 OR count(CASE WHEN label = 0 THEN 1 END) = 0
            THEN NULL ELSE
       (SELECT sum(CASE WHEN a.score > b.score THEN 1.0 WHEN a.score = b.score THEN 0.5 ELSE 0 END)
        FROM s a, s b WHERE a.split = s0.split AND b.split = s0.split AND a.label = 1 AND b.label = 0)
       / (count(CASE WHEN label = 1 THEN 1 END) * count(CASE WHEN label = 0 THEN 1 END)) END AS auc
FROM s s0 GROUP BY split"""

KS_CURVE = f"""WITH {CURVE_BASE}
SELECT split, score, CASE WHEN N = 0 THEN NULL ELSE le0 / N END AS cdf_0,
       CASE WHEN P = 0 THEN NULL ELSE le1 / P END AS cdf_1,
       CASE WHEN N = 0 THEN NULL ELSE le0 / N END - CASE WHEN P = 0 THEN NULL ELSE le1 / P END AS gap
FROM cur"""

KS_STATISTIC = f"""WITH {CURVE_BASE},
k AS (SELECT split, score, le0 / N - le1 / P AS gap, le0 * P - le1 * N AS exact, P, N FROM cur),
ranked AS (SELECT *, row_number() OVER (PARTITION BY split ORDER BY exact DESC, score ASC) AS r FROM k)
SELECT split, CASE WHEN P > 0 AND N > 0 THEN gap END AS ks,
       CASE WHEN P > 0 AND N > 0 THEN score END AS at_score
FROM ranked WHERE r = 1"""

GAIN_CURVE = f"""WITH {CURVE_BASE}
SELECT split, 1 AS class, score, (tp + fp) / (P + N) AS targeted,
       CASE WHEN P = 0 THEN NULL ELSE tp / P END AS gain FROM cur
UNION ALL
SELECT split, 0 AS class, score, (le1 + le0) / (P + N) AS targeted,
       CASE WHEN N = 0 THEN NULL ELSE le0 / N END AS gain FROM cur"""

LIFT_CURVE = f"""WITH g AS ({GAIN_CURVE})
SELECT split, class, score, targeted, gain / targeted AS lift FROM g"""

APPLY_TUNED_THRESHOLD = f"""WITH {BEST_F1_CTES}
SELECT s.as_of, s.customer_id, s.split, s.label, s.score,
       CAST(s.score >= (SELECT threshold FROM best WHERE split = 'dev') AS INTEGER) AS predicted
FROM s"""

THRESHOLD_REPORT = f"""WITH {BEST_F1_CTES},
t AS (SELECT threshold FROM best WHERE split = 'dev'),
r AS (
  SELECT s.split, 'default' AS rule, 0.5 AS threshold, s.label, CAST(s.score > 0.5 AS INTEGER) AS p FROM s
  UNION ALL
  SELECT s.split, 'tuned', t.threshold, s.label, CAST(s.score >= t.threshold AS INTEGER) FROM s, t),
c AS (SELECT split, rule, threshold, count(*) AS n,
             count(CASE WHEN p = 1 AND label = 1 THEN 1 END) AS tp,
             count(CASE WHEN p = 1 AND label = 0 THEN 1 END) AS fp,
             count(CASE WHEN p = 0 AND label = 1 THEN 1 END) AS fn,
             count(CASE WHEN p = 0 AND label = 0 THEN 1 END) AS tn
      FROM r GROUP BY 1, 2, 3)
SELECT split, rule, CAST(threshold AS DOUBLE) AS threshold, (tp + tn) / n AS accuracy,
       CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
       CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall
FROM c"""

OUT_OF_TIME_SPLIT = f"""WITH tr AS ({TRAINING_TABLE})
SELECT as_of, customer_id, churned,
       CASE WHEN as_of = (SELECT max(as_of) FROM tr) THEN 'oot' ELSE 'dev' END AS split
FROM tr"""

CHURN_RATE_BY_ACTIVE_DAYS = f"""WITH tr AS ({TRAINING_TABLE})
SELECT active_days_21, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(CASE WHEN churned = 1 THEN 1 END) AS BIGINT) AS churned,
       count(CASE WHEN churned = 1 THEN 1 END) / count(*) AS churn_rate
FROM tr GROUP BY 1"""

CHURN_RATE_BY_EMAIL = f"""WITH tr AS ({TRAINING_TABLE}), {CURRENT_CUSTOMERS}
SELECT cur.has_email, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(CASE WHEN tr.churned = 1 THEN 1 END) AS BIGINT) AS churned,
       count(CASE WHEN tr.churned = 1 THEN 1 END) / count(*) AS churn_rate
FROM tr LEFT JOIN cur USING (customer_id) GROUP BY 1"""

STAND_IN_SCORES_SEPTEMBER = f"""WITH g AS ({general_sql('2024-09-01', '2024-09-30')})
SELECT as_of, customer_id, CAST(recency_days + (40 // frequency_days) AS DOUBLE) / 62 AS score FROM g"""

LATEST_SCORE_PER_CUSTOMER = f"""WITH sc AS ({STAND_IN_SCORES_SEPTEMBER})
SELECT customer_id, max(as_of) AS as_of, arg_max(score, as_of) AS churn_probability
FROM sc GROUP BY 1"""

CAMPAIGN_TIERS = f"""WITH g AS ({general_sql('2024-09-30', '2024-09-30')}),
sc AS (SELECT as_of, customer_id, CAST(recency_days + (40 // frequency_days) AS DOUBLE) / 62 AS score FROM g)
SELECT as_of, customer_id, score, CASE WHEN score > 0.7 THEN 'strategic' ELSE 'mass' END AS tier
FROM sc WHERE score >= 0.4"""

BACKTEST_JUNE = f"""WITH {CLEAN}, g AS ({general_sql('2024-06-01', '2024-06-30')}),
sc AS (
  SELECT g.as_of, g.customer_id, CAST(recency_days + (40 // frequency_days) AS DOUBLE) / 62 AS score,
         CAST(NOT EXISTS (SELECT 1 FROM clean c WHERE c.customer_id = g.customer_id
                          AND c.ts >= CAST(g.as_of AS TIMESTAMP)
                          AND c.ts < CAST(g.as_of + INTERVAL 21 DAY AS TIMESTAMP)) AS INTEGER) AS churned
  FROM g)
SELECT as_of, CAST(least(floor(score * 10), 9) AS DOUBLE) / 10 AS band, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(sum(churned) AS BIGINT) AS churned, sum(churned) / count(*) AS churn_rate,
       avg(score) AS mean_score
FROM sc GROUP BY 1, 2"""

CHURN_LABELS_MAY_JUNE = f"""WITH g AS ({general_sql('2024-05-01', '2024-06-30')})
SELECT a.as_of, a.customer_id,
       CASE WHEN a.as_of + INTERVAL 21 DAY > TIMESTAMP '2024-06-30 00:00:00' THEN NULL
            WHEN EXISTS (SELECT 1 FROM g b WHERE b.customer_id = a.customer_id
                         AND b.as_of = CAST(a.as_of + INTERVAL 21 DAY AS DATE)) THEN 0 ELSE 1 END AS churned
FROM g a"""

REWRITTEN_JUNE_DATES = f"""WITH g AS ({general_sql('2024-06-01', '2024-06-10')})
SELECT * FROM g WHERE as_of <> DATE '2024-06-06'"""

STORED_POINTS_SELECTED_DATES = f"""WITH p AS ({POINTS_FEATURES_JUNE})
SELECT * FROM p WHERE as_of IN (DATE '2024-06-03', DATE '2024-06-17', DATE '2024-07-15')"""

SCORE_HISTORY = f"""WITH g AS ({general_sql('2024-09-28', '2024-09-30')})
SELECT as_of, customer_id,
       CAST(recency_days + (40 // frequency_days) AS DOUBLE) / 62
         * CASE WHEN as_of = DATE '2024-09-30' THEN 0.5 ELSE 1.0 END AS churn_probability
FROM g WHERE as_of IN (DATE '2024-09-28', DATE '2024-09-30')"""

LATEST_SPINE_SEPTEMBER = f"""WITH {CLEAN}, {dates('2024-09-30', '2024-09-30')}
SELECT DISTINCT d.as_of, c.customer_id FROM dates d JOIN clean c ON {in_window(21)}"""

DEDUPED_FIRST_WEEK = f"""WITH g AS ({general_sql('2024-06-01', '2024-06-07')})
SELECT as_of, customer_id, recency_days, frequency_days, monetary_points, tenure_days, txns_per_day,
       points_per_day + 1 AS points_per_day FROM g"""


def _store_counts(start: str, stop: str) -> str:
    g, p, pr, t = (general_sql(start, stop), points_sql(start, stop), product_sql(start, stop),
                   transaction_sql(start, stop))
    parts = []
    for name, sql in (("general_features", g), ("points_features", p), ("product_features", pr),
                      ("transaction_features", t)):
        parts.append(f"""SELECT '{name}' AS table_name, d.as_of, CAST(count(x.customer_id) AS BIGINT) AS n_rows
FROM ({dates(start, stop).split(' AS ', 1)[1]}) d LEFT JOIN ({sql}) x USING (as_of) GROUP BY 1, 2""")
    return "\nUNION ALL\n".join(parts)


STORE_COUNTS_SEPTEMBER = _store_counts("2024-09-01", "2024-09-30")
STORE_COUNTS_AUGUST = _store_counts("2024-08-01", "2024-08-31")

STORE_QUALITY_JUNE = f"""WITH c AS ({_store_counts('2024-06-01', '2024-06-30')})
SELECT table_name, as_of, n_rows, CAST(0 AS BIGINT) AS duplicate_keys, CAST(0 AS BIGINT) AS violations,
       CAST(0 AS BIGINT) AS missing_keys FROM c"""

POINTS_FEATURES_SEPTEMBER = points_sql("2024-09-01", "2024-09-30")

LATE_ROW_DATES = f"""WITH {dates('2024-01-01', '2024-06-30')},
late AS (
  SELECT txn_id, min(CASE WHEN customer_id IS NOT NULL AND ts IS NOT NULL THEN customer_id END) AS customer_id,
         min(CASE WHEN customer_id IS NOT NULL AND ts IS NOT NULL THEN CAST(ts AS DATE) END) AS day
  FROM point_transactions WHERE txn_id IS NOT NULL
  GROUP BY txn_id
  HAVING min(loaded_at) >= TIMESTAMP '2024-07-01 00:00:00'
     AND count(CASE WHEN customer_id IS NOT NULL AND ts IS NOT NULL THEN 1 END) > 0)
SELECT d.as_of, CAST(count(DISTINCT l.txn_id) AS BIGINT) AS late_rows,
       CAST(count(DISTINCT l.customer_id) AS BIGINT) AS customers
FROM dates d JOIN late l ON l.day < d.as_of GROUP BY 1"""

ARRIVAL_MONITOR = """WITH rows AS (SELECT *, CAST(loaded_at AS DATE) AS load_day FROM point_transactions),
firsts AS (SELECT txn_id, CAST(min(loaded_at) AS DATE) AS d FROM point_transactions GROUP BY 1)
SELECT r.load_day, CAST(count(*) AS BIGINT) AS n_rows,
       CAST((SELECT count(*) FROM firsts f WHERE f.d = r.load_day) AS BIGINT) AS new_txns,
       CAST(count(CASE WHEN r.ts IS NOT NULL AND r.loaded_at > r.ts + INTERVAL 1 DAY THEN 1 END) AS BIGINT)
         AS late_rows,
       CAST(count(CASE WHEN r.customer_id IS NULL OR r.ts IS NULL THEN 1 END) AS BIGINT) AS invalid_rows,
       CAST(max(r.load_day - CAST(r.ts AS DATE)) AS INTEGER) AS max_lag_days
FROM rows r GROUP BY 1"""

# Query name -> reference SQL of its standard run.
BY_QUERY = {
    "rfm_snapshot": RFM_SNAPSHOT,
    "backfill_general_features": GENERAL_FEATURES_JUNE,
    "backfill_points_features": POINTS_FEATURES_JUNE,
    "backfill_product_features": PRODUCT_FEATURES_JUNE,
    "backfill_transaction_features": TRANSACTION_FEATURES_JUNE,
    "general_features_full_history": GENERAL_FEATURES_FULL_HISTORY_JUNE,
    "transaction_features_full_history": TRANSACTION_FEATURES_FULL_HISTORY_JUNE,
    "backfill_feature_store": STORE_COUNTS_SEPTEMBER,
    "resume_feature_backfill": STORE_COUNTS_AUGUST,
    "feature_store_quality_checks": STORE_QUALITY_JUNE,
    "ingest_transactions": CLEAN_LOG,
    "incremental_transaction_load": CLEAN_LOG,
    "quarantine_invalid_transactions": QUARANTINED_ROWS,
    "upsert_customers": CURRENT_CUSTOMER_VERSIONS,
    "transactions_with_email_flag": TRANSACTIONS_WITH_EMAIL,
    "transactions_with_products": TRANSACTIONS_WITH_PRODUCT_LINES,
    "orphan_product_lines": ORPHAN_LINES,
    "daily_customer_activity": DAILY_ROWS,
    "active_day_gaps": ACTIVE_DAY_GAPS,
    "fill_gap_indicator": FILL_GAP_JUNE_FIRST,
    "daily_active_customers": DAILY_DASHBOARD,
    "cohort_retention_matrix": COHORT_RETENTION,
    "activity_episodes": ACTIVITY_EPISODES,
    "points_balance_as_of": POINTS_BALANCE_JULY_FIRST,
    "category_points_daily": CATEGORY_POINTS_DAILY,
    "churn_rate_by_snapshot": CHURN_RATE_BY_MONTH,
    "training_cohort": COHORT_KEYS,
    "build_training_table": TRAINING_TABLE,
    "out_of_time_split": OUT_OF_TIME_SPLIT,
    "churn_rate_by_activity": CHURN_RATE_BY_ACTIVE_DAYS,
    "churn_rate_by_email_flag": CHURN_RATE_BY_EMAIL,
    "classification_metrics": CLASSIFICATION_METRICS,
    "confusion_matrix": CONFUSION_MATRIX,
    "precision_recall_curve": PRECISION_RECALL_CURVE,
    "best_f1_threshold": BEST_F1,
    "roc_auc": ROC_AUC,
    "ks_curve": KS_CURVE,
    "ks_statistic": KS_STATISTIC,
    "gain_curve": GAIN_CURVE,
    "lift_curve": LIFT_CURVE,
    "apply_threshold": APPLY_TUNED_THRESHOLD,
    "threshold_report": THRESHOLD_REPORT,
    "latest_score_per_customer": LATEST_SCORE_PER_CUSTOMER,
    "campaign_target_lists": CAMPAIGN_TIERS,
    "backtest_scores_vs_outcome": BACKTEST_JUNE,
    "churn_labels": CHURN_LABELS_MAY_JUNE,
    "rewrite_snapshot_dates": REWRITTEN_JUNE_DATES,
    "read_feature_snapshots": STORED_POINTS_SELECTED_DATES,
    "read_score_history": SCORE_HISTORY,
    "latest_snapshot_spine": LATEST_SPINE_SEPTEMBER,
    "dedupe_snapshot_rows": DEDUPED_FIRST_WEEK,
    "late_rows_affected_dates": LATE_ROW_DATES,
}

MODEL_FEATURE_NAMES = [
    "recency_days", "frequency_days", "monetary_points", "tenure_days", "txns_per_day",
    "points_per_day", "earned_21", "earned_14", "earned_7", "redeemed_21", "redeemed_14",
    "redeemed_7", "share_chat", "share_reward", "share_checkin", "share_streak",
    "chat_points_per_day", "txns_21", "txns_14", "txns_7", "active_days_21", "active_days_14",
    "active_days_7", "mean_gap_days", "is_repeat"]

_PROFILE_ROWS = "\nUNION ALL\n".join(
    f"SELECT '{f}' AS feature, CAST(avg(CASE WHEN churned = 0 THEN {f} END) AS DOUBLE) AS mean_0, "
    f"CAST(avg(CASE WHEN churned = 1 THEN {f} END) AS DOUBLE) AS mean_1 FROM dev"
    for f in MODEL_FEATURE_NAMES)

CLASS_PROFILE = f"""WITH tr AS ({TRAINING_TABLE}),
dev AS (SELECT * FROM tr WHERE as_of < (SELECT max(as_of) FROM tr)),
m AS ({_PROFILE_ROWS})
SELECT feature, mean_0, mean_1, mean_0 - mean_1 AS diff,
       CASE WHEN mean_1 = 0 THEN NULL ELSE mean_0 / mean_1 END AS ratio
FROM m"""

FEATURE_RANKS = f"""WITH p AS ({CLASS_PROFILE})
SELECT feature, ratio, CAST(row_number() OVER (ORDER BY ratio DESC NULLS LAST, feature ASC) AS INTEGER) AS rank
FROM p"""

RUN_METRICS_STAND_IN = f"""WITH {SCORED_SET},
c AS (SELECT split, count(*) AS n,
             count(CASE WHEN score > 0.5 AND label = 1 THEN 1 END) AS tp,
             count(CASE WHEN score > 0.5 AND label = 0 THEN 1 END) AS fp,
             count(CASE WHEN score <= 0.5 AND label = 1 THEN 1 END) AS fn,
             count(CASE WHEN score <= 0.5 AND label = 0 THEN 1 END) AS tn
      FROM s GROUP BY 1),
auc AS (
  SELECT s0.split,
         CASE WHEN count(CASE WHEN label = 1 THEN 1 END) = 0 OR count(CASE WHEN label = 0 THEN 1 END) = 0
              THEN NULL ELSE
         (SELECT sum(CASE WHEN a.score > b.score THEN 1.0 WHEN a.score = b.score THEN 0.5 ELSE 0 END)
          FROM s a, s b WHERE a.split = s0.split AND b.split = s0.split AND a.label = 1 AND b.label = 0)
         / (count(CASE WHEN label = 1 THEN 1 END) * count(CASE WHEN label = 0 THEN 1 END)) END AS auc
  FROM s s0 GROUP BY s0.split),
m AS (
  SELECT split, 'accuracy' AS metric, CAST((tp + tn) / n AS DOUBLE) AS metric_value FROM c
  UNION ALL SELECT split, 'precision', CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END FROM c
  UNION ALL SELECT split, 'recall', CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END FROM c
  UNION ALL SELECT split, 'auc', CAST(auc AS DOUBLE) FROM auc)
SELECT 'standin-1' AS run_id, split, metric, metric_value FROM m"""

BY_QUERY.update({
    "class_profile": CLASS_PROFILE,
    "rank_features": FEATURE_RANKS,
    "run_metrics": RUN_METRICS_STAND_IN,
})


def _scoring_sql(day: str) -> str:
    g, p = general_sql(day, day), points_sql(day, day)
    pr, t = product_sql(day, day), transaction_sql(day, day)
    return f"""WITH g AS ({g}), p AS ({p}), pr AS ({pr}), t AS ({t})
SELECT g.as_of, g.customer_id,
       g.recency_days, g.frequency_days, g.monetary_points, g.tenure_days, g.txns_per_day,
       g.points_per_day,
       p.earned_21, p.earned_14, p.earned_7, p.redeemed_21, p.redeemed_14, p.redeemed_7,
       pr.share_chat, pr.share_reward, pr.share_checkin, pr.share_streak, pr.chat_points_per_day,
       t.txns_21, t.txns_14, t.txns_7, t.active_days_21, t.active_days_14, t.active_days_7,
       coalesce(t.mean_gap_days, -1.0) AS mean_gap_days,
       CAST(t.mean_gap_days IS NOT NULL AS INTEGER) AS is_repeat
FROM g JOIN p USING (as_of, customer_id) LEFT JOIN pr USING (as_of, customer_id)
JOIN t USING (as_of, customer_id)"""


SCORING_TABLE_SEPTEMBER_END = _scoring_sql("2024-09-30")

BY_QUERY["build_scoring_table"] = SCORING_TABLE_SEPTEMBER_END

FEATURES_BEFORE_REDEMPTION = f"""WITH {CLEAN},
g AS (SELECT * FROM ({general_sql('2024-01-08', '2024-09-30')})
      WHERE date_diff('day', DATE '2024-01-08', as_of) % 7 = 0),
redeemed AS (SELECT txn_id, customer_id, ts, points, tx_date FROM clean WHERE points < 0)
SELECT r.txn_id, r.customer_id, r.ts, r.points, g.as_of,
       CAST(date_diff('day', g.as_of, r.tx_date) AS INTEGER) AS age_days,
       g.recency_days, g.frequency_days, g.monetary_points, g.tenure_days, g.txns_per_day, g.points_per_day
FROM redeemed r ASOF LEFT JOIN g ON r.customer_id = g.customer_id AND r.tx_date >= g.as_of"""

BY_QUERY["features_before_redemption"] = FEATURES_BEFORE_REDEMPTION
BY_QUERY["newest_first"] = TRAINING_TABLE

CUSTOMER_VALUE_AT_RISK = f"""WITH {BEST_F1_CTES},
t AS (SELECT (SELECT threshold FROM best WHERE split = 'dev') AS threshold),
tx AS (SELECT txn_id, min(customer_id) AS customer_id, min(ts) AS ts, min(points) AS points FROM point_transactions
       WHERE txn_id IS NOT NULL AND customer_id IS NOT NULL AND ts IS NOT NULL GROUP BY txn_id),
sc AS ({STAND_IN_SCORES_SEPTEMBER}),
held AS (SELECT sc.as_of, sc.customer_id, coalesce(sum(tx.points), 0) AS balance
         FROM sc JOIN t ON sc.score >= t.threshold
         JOIN tx ON tx.customer_id = sc.customer_id AND tx.ts < CAST(sc.as_of AS TIMESTAMP) GROUP BY 1, 2),
days AS (SELECT DISTINCT as_of FROM sc)
SELECT d.as_of, t.threshold, count(h.customer_id) AS customers, CAST(coalesce(sum(h.balance), 0) AS BIGINT) AS balance,
       CAST(coalesce(sum(greatest(h.balance, 0)), 0) AS BIGINT) AS spendable
FROM days d CROSS JOIN t LEFT JOIN held h ON h.as_of = d.as_of GROUP BY 1, 2"""

RETENTION_BY_FIRST_PRODUCT = f"""WITH tr AS ({TRAINING_TABLE}), {CLEAN}, cats AS ({_CATEGORY_ROWS}),
earned AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY ts, txn_id) AS r FROM clean WHERE points > 0),
lines AS (SELECT e.customer_id, e.ts, {lower_ascii('l.product')} AS folded
          FROM earned e JOIN product_lines l ON l.txn_id = e.txn_id WHERE e.r = 1),
tags AS (SELECT DISTINCT l.customer_id, l.ts, coalesce(c.category, 'other') AS category
         FROM lines l LEFT JOIN cats c ON contains(l.folded, c.pattern))
SELECT coalesce(g.category, 'none') AS category, count(*) AS n_rows, count(DISTINCT tr.customer_id) AS customers,
       count(CASE WHEN tr.churned = 1 THEN 1 END) AS churned,
       count(CASE WHEN tr.churned = 1 THEN 1 END) / count(*) AS churn_rate
FROM tr LEFT JOIN tags g ON g.customer_id = tr.customer_id AND g.ts < CAST(tr.as_of AS TIMESTAMP) GROUP BY 1"""

#: A day is alerted if no later one was known when its quiet days were over.
CHURN_ALERTS = """WITH seen AS (
  SELECT customer_id, CAST(ts AS DATE) AS day, min(loaded_at) AS known FROM point_transactions
  WHERE txn_id IS NOT NULL AND customer_id IS NOT NULL AND ts IS NOT NULL GROUP BY 1, 2),
due AS (SELECT *, greatest(day + 22, CAST(known AS DATE) + 1) AS alert_day FROM seen)
SELECT customer_id, day AS last_day, alert_day,
       CAST(EXISTS (SELECT 1 FROM seen s WHERE s.customer_id = d.customer_id AND s.day > d.day AND s.day < d.alert_day)
            AS INTEGER) AS withdrawn
FROM due d
WHERE CAST(alert_day AS TIMESTAMP) <= (SELECT max(loaded_at) FROM point_transactions)
  AND NOT EXISTS (SELECT 1 FROM seen s WHERE s.customer_id = d.customer_id AND s.day > d.day
                  AND s.known < CAST(d.alert_day AS TIMESTAMP))"""

BY_QUERY["customer_value_at_risk"] = CUSTOMER_VALUE_AT_RISK
BY_QUERY["retention_by_first_product"] = RETENTION_BY_FIRST_PRODUCT
