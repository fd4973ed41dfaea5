"""SQL (DuckDB dialect) stating what each job returns, used to test the Spark jobs.

Each constant is one query over views named after the input tables. The SQL is a plain
restatement of the rules, written independently of the Spark plans it checks.
"""

# Acceptance patterns for orders 1 to 3 over Hebrew letters U+05D0 to U+05EA, whole-string match.
_P1 = r"[\x{05D0}-\x{05EA}]{2,} *"
_P2 = r"[\x{05D0}-\x{05EA}]{2,} [\x{05D0}-\x{05EA}]{2,} *"
_P3 = r"[\x{05D0}-\x{05EA}]{2,} [\x{05D0}-\x{05EA}]{2,} [\x{05D0}-\x{05EA}]{2,} *"

# Counts per order from the corpora: accepted, non-null, non-negative records summed per trimmed n-gram.
CORPUS_COUNTS_CTE = f"""
u AS (SELECT rtrim(ngram, ' ') AS ngram, CAST(sum(occurrences) AS BIGINT) AS cnt, count(*) AS recs
      FROM gram1_records WHERE regexp_full_match(ngram, '{_P1}') AND occurrences >= 0 GROUP BY 1),
b AS (SELECT rtrim(ngram, ' ') AS ngram, CAST(sum(occurrences) AS BIGINT) AS cnt
      FROM gram2_records WHERE regexp_full_match(ngram, '{_P2}') AND occurrences >= 0 GROUP BY 1),
t AS (SELECT rtrim(ngram, ' ') AS ngram, CAST(sum(occurrences) AS BIGINT) AS cnt
      FROM gram3_records WHERE regexp_full_match(ngram, '{_P3}') AND occurrences >= 0 GROUP BY 1)
"""

# Complete trigrams scored with the interpolated probability, from CTEs u, b, t and tot(c0).
SCORED_CTE = """
s AS (SELECT ngram, split_part(ngram, ' ', 1) AS w1, split_part(ngram, ' ', 2) AS w2,
             split_part(ngram, ' ', 3) AS w3, cnt AS n3 FROM t),
w AS (SELECT s.*, tot.c0, u1.cnt AS c1, u2.cnt AS n1, b1.cnt AS c2, b2.cnt AS n2
      FROM s JOIN u u1 ON u1.ngram = s.w2 JOIN u u2 ON u2.ngram = s.w3
      JOIN b b1 ON b1.ngram = s.w1 || ' ' || s.w2 JOIN b b2 ON b2.ngram = s.w2 || ' ' || s.w3
      CROSS JOIN tot WHERE tot.c0 > 0 AND u1.cnt > 0 AND b1.cnt > 0),
k AS (SELECT *, (log10(n2 + 1) + 1) / (log10(n2 + 1) + 2) AS k2,
                (log10(n3 + 1) + 1) / (log10(n3 + 1) + 2) AS k3 FROM w),
p AS (SELECT w1, w2, w3,
             k3 * n3 / c2 + (1 - k3) * k2 * n2 / c1 + (1 - k3) * (1 - k2) * n1 / c0 AS prob FROM k),
m AS (SELECT w1, w2, min(w3) AS w3, prob FROM p GROUP BY w1, w2, prob)
"""

# The sorted next-word table with ties reduced, c0 counting accepted unigram records.
NEXT_WORD_TABLE_SQL = f"""
WITH {CORPUS_COUNTS_CTE},
tot AS (SELECT coalesce(sum(recs), 0) AS c0 FROM u),
{SCORED_CTE}
SELECT row_number() OVER (ORDER BY w1, w2, prob DESC) AS pos, w1, w2, w3, prob FROM m
"""

# The same table with c0 counting accepted unigram occurrences.
NEXT_WORD_TABLE_TOKEN_TOTAL_SQL = f"""
WITH {CORPUS_COUNTS_CTE},
tot AS (SELECT coalesce(sum(cnt), 0) AS c0 FROM u),
{SCORED_CTE}
SELECT row_number() OVER (ORDER BY w1, w2, prob DESC) AS pos, w1, w2, w3, prob FROM m
"""

# Every complete trigram, ties kept, ordered by w1, w2, prob descending, w3.
NEXT_WORD_TABLE_WITH_TIES_SQL = f"""
WITH {CORPUS_COUNTS_CTE},
tot AS (SELECT coalesce(sum(recs), 0) AS c0 FROM u),
{SCORED_CTE}
SELECT row_number() OVER (ORDER BY w1, w2, prob DESC, w3) AS pos, w1, w2, w3, prob FROM p
"""

# Counts per order from saved count lines: key before the first tab, counts summed per key.
SAVED_COUNTS_CTE = r"""
cl AS (SELECT order_n, CASE WHEN strpos(line, chr(9)) > 0 THEN substr(line, 1, strpos(line, chr(9)) - 1) ELSE line END AS ngram,
              CASE WHEN strpos(line, chr(9)) > 0 AND regexp_full_match(substr(line, strpos(line, chr(9)) + 1), '[+-]?[0-9]+')
                   THEN TRY_CAST(substr(line, strpos(line, chr(9)) + 1) AS BIGINT) END AS cnt
       FROM count_lines),
sc AS (SELECT order_n, ngram, CAST(sum(cnt) AS BIGINT) AS cnt FROM cl
       WHERE ngram <> '@6xrY~' AND ngram <> '' AND cnt IS NOT NULL
         AND regexp_full_match(ngram, '[^ ]+( [^ ]+)*')
         AND length(ngram) - length(replace(ngram, ' ', '')) + 1 = order_n
       GROUP BY 1, 2),
u AS (SELECT ngram, cnt FROM sc WHERE order_n = 1),
b AS (SELECT ngram, cnt FROM sc WHERE order_n = 2),
t AS (SELECT ngram, cnt FROM sc WHERE order_n = 3),
tot AS (SELECT coalesce(CAST(sum(cnt) AS BIGINT), 0) AS c0 FROM cl WHERE order_n = 1 AND ngram = '@6xrY~')
"""

# The sorted next-word table built from saved count lines.
NEXT_WORD_TABLE_FROM_COUNTS_SQL = f"""
WITH {SAVED_COUNTS_CTE},
{SCORED_CTE}
SELECT row_number() OVER (ORDER BY w1, w2, prob DESC) AS pos, w1, w2, w3, prob FROM m
"""

# Whole model from saved counts, unsorted and with ties: the scored rows p of SCORED_CTE.
_FROM_COUNTS = f"WITH {SAVED_COUNTS_CTE}, {SCORED_CTE}"

# Order-3 acceptance as a column of a parsed line (field 1 of a delivery line, order in order_n).
_WORD = r"[\x{05D0}-\x{05EA}]{2,}"
_DELIVERY_NGRAM_OK = f"""(CASE order_n WHEN 1 THEN regexp_full_match(f[1], '{_P1}')
                   WHEN 2 THEN regexp_full_match(f[1], '{_P2}')
                   WHEN 3 THEN regexp_full_match(f[1], '{_P3}') ELSE false END)"""
# ASCII digits within 32 or 64 bits.
_INT_OK = "(regexp_full_match({x}, '[0-9]+') AND TRY_CAST({x} AS INTEGER) IS NOT NULL)"
_LONG_OK = "(regexp_full_match({x}, '[0-9]+') AND TRY_CAST({x} AS BIGINT) IS NOT NULL)"

# Delivered lines split into fields.
_DELIVERY_FIELDS = "dl AS (SELECT rec_id, order_n, line, string_split(line, chr(9)) AS f FROM corpus_lines)"

# Delivered lines that count (three or more fields, accepted n-gram, plain 64-bit count).
_COUNTING_LINES = f"""{_DELIVERY_FIELDS},
cnt_lines AS (SELECT order_n, line, rtrim(f[1], ' ') AS ngram, CAST(f[3] AS BIGINT) AS occ FROM dl
              WHERE len(f) >= 3 AND {_DELIVERY_NGRAM_OK} AND {_LONG_OK.format(x='f[3]')})"""

# Unigram, bigram and trigram counts of the corpora with the corpus total on the sentinel key.
UNIGRAM_COUNTS_WITH_TOTAL_SQL = f"""
WITH {CORPUS_COUNTS_CTE}
SELECT ngram, cnt FROM u UNION ALL SELECT '@6xrY~', CAST(coalesce(sum(recs), 0) AS BIGINT) FROM u
"""
BIGRAM_COUNTS_SQL = f"WITH {CORPUS_COUNTS_CTE} SELECT ngram, cnt FROM b"
TRIGRAM_COUNTS_SQL = f"WITH {CORPUS_COUNTS_CTE} SELECT ngram, cnt FROM t"

# Count lines of the unigram output, total line included.
UNIGRAM_COUNT_LINES_SQL = f"""
WITH {CORPUS_COUNTS_CTE}
SELECT ngram || chr(9) || CAST(cnt AS VARCHAR) AS line FROM u
UNION ALL SELECT '@6xrY~' || chr(9) || CAST(coalesce(sum(recs), 0) AS VARCHAR) FROM u
"""

# Long component rows of the saved trigrams: c1, n1, c0 (step 4) and c2, n2 (step 5).
UNIGRAM_COMPONENTS_SQL = f"""
WITH {SAVED_COUNTS_CTE},
tri AS (SELECT ngram, split_part(ngram, ' ', 1) AS w1, split_part(ngram, ' ', 2) AS w2, split_part(ngram, ' ', 3) AS w3 FROM t),
tot0 AS (SELECT CAST(sum(cnt) AS BIGINT) AS c0 FROM cl WHERE order_n = 1 AND ngram = '@6xrY~')
SELECT tri.ngram, 'c1' AS role, u.cnt AS value FROM tri JOIN u ON u.ngram = tri.w2
UNION ALL SELECT tri.ngram, 'n1', u.cnt FROM tri JOIN u ON u.ngram = tri.w3
UNION ALL SELECT tri.ngram, 'c0', tot0.c0 FROM tri, tot0 WHERE tot0.c0 IS NOT NULL
"""
BIGRAM_COMPONENTS_SQL = f"""
WITH {SAVED_COUNTS_CTE},
tri AS (SELECT ngram, split_part(ngram, ' ', 1) AS w1, split_part(ngram, ' ', 2) AS w2, split_part(ngram, ' ', 3) AS w3 FROM t)
SELECT tri.ngram, 'c2' AS role, b.cnt AS value FROM tri JOIN b ON b.ngram = tri.w1 || ' ' || tri.w2
UNION ALL SELECT tri.ngram, 'n2', b.cnt FROM tri JOIN b ON b.ngram = tri.w2 || ' ' || tri.w3
"""
# Both join outputs and the n3 rows, as one long table.
UNION_COMPONENTS_SQL = f"""
SELECT * FROM ({UNIGRAM_COMPONENTS_SQL})
UNION ALL SELECT * FROM ({BIGRAM_COMPONENTS_SQL})
UNION ALL (WITH {SAVED_COUNTS_CTE} SELECT ngram, 'n3', CAST(sum(cnt) AS BIGINT) FROM cl
           WHERE order_n = 3 AND ngram <> '' AND cnt IS NOT NULL GROUP BY 1)
"""
# Component text lines of both join steps.
COMPONENT_LINES_SQL = f"""
SELECT ngram || chr(9) || role || chr(9) || CAST(value AS VARCHAR) AS line
FROM (SELECT * FROM ({UNIGRAM_COMPONENTS_SQL}) UNION ALL SELECT * FROM ({BIGRAM_COMPONENTS_SQL}))
"""
# One wide row per trigram of the long table; the largest value of a repeated role.
ASSEMBLED_COMPONENTS_SQL = f"""
SELECT ngram,
       max(value) FILTER (WHERE role = 'c0') AS c0, max(value) FILTER (WHERE role = 'c1') AS c1,
       max(value) FILTER (WHERE role = 'n1') AS n1, max(value) FILTER (WHERE role = 'c2') AS c2,
       max(value) FILTER (WHERE role = 'n2') AS n2, max(value) FILTER (WHERE role = 'n3') AS n3
FROM ({UNION_COMPONENTS_SQL}) GROUP BY ngram
"""
# Per trigram, its 'role<TAB>value' texts sorted by code point and joined.
CONCATENATED_COMPONENTS_SQL = f"""
SELECT ngram, array_to_string(list_sort(list(role || chr(9) || CAST(value AS VARCHAR))), '') AS joined
FROM ({UNION_COMPONENTS_SQL}) GROUP BY ngram
"""

# Scored complete saved trigrams, unsorted, ties kept.
SAVED_TRIGRAM_SCORES_SQL = f"{_FROM_COUNTS} SELECT w1, w2, w3, prob FROM p"

# Complete saved trigrams with their six inputs; and their interpolation weights.
COMPLETE_SAVED_TRIGRAMS_SQL = f"{_FROM_COUNTS} SELECT ngram, c0, c1, n1, c2, n2, n3 FROM w"
SAVED_TRIGRAM_WEIGHTS_SQL = f"{_FROM_COUNTS} SELECT ngram, n2, n3, k2, k3 FROM k"

# Model lines parsed: three-word key split into words, prob as a double.
_MODEL_ROWS = r"""
mr AS (SELECT CASE WHEN regexp_full_match(split_part(line, chr(9), 1), '[^ ]+ [^ ]+ [^ ]+') THEN split_part(split_part(line, chr(9), 1), ' ', 1) END AS w1,
              CASE WHEN regexp_full_match(split_part(line, chr(9), 1), '[^ ]+ [^ ]+ [^ ]+') THEN split_part(split_part(line, chr(9), 1), ' ', 2) END AS w2,
              CASE WHEN regexp_full_match(split_part(line, chr(9), 1), '[^ ]+ [^ ]+ [^ ]+') THEN split_part(split_part(line, chr(9), 1), ' ', 3) END AS w3,
              CASE WHEN strpos(line, chr(9)) > 0 AND regexp_full_match(split_part(line, chr(9), 2), '[+-]?(NaN|Infinity|([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)')
                   THEN TRY_CAST(split_part(line, chr(9), 2) AS DOUBLE) END AS prob
       FROM model_lines)
"""
MODEL_LINE_ROWS_SQL = f"WITH {_MODEL_ROWS} SELECT w1, w2, w3, prob FROM mr"
SORTED_SAVED_MODEL_SQL = f"""
WITH {_MODEL_ROWS},
ok AS (SELECT w1, w2, min(w3) AS w3, prob FROM mr WHERE w1 IS NOT NULL AND isfinite(prob) GROUP BY w1, w2, prob)
SELECT row_number() OVER (ORDER BY w1, w2, prob DESC, w3) AS pos, w1, w2, w3, prob FROM ok
"""
TIE_DROPPED_MODEL_LINES_SQL = f"""
WITH {_MODEL_ROWS}
SELECT w1, w2, w3, prob FROM (
  SELECT *, row_number() OVER (PARTITION BY w1, w2, prob ORDER BY w3) AS rn FROM mr WHERE isfinite(prob))
WHERE rn > 1
"""
UNUSUAL_MODEL_SCORES_SQL = f"""
WITH {_MODEL_ROWS}
SELECT * FROM (SELECT w1, w2, w3, prob,
  CASE WHEN isnan(prob) THEN 'nan' WHEN isinf(prob) THEN 'infinite' WHEN prob > 1 THEN 'above_one' END AS kind FROM mr)
WHERE kind IS NOT NULL
"""
BAD_MODEL_LINES_SQL = r"""
SELECT line, reason FROM (
  SELECT line, CASE
    WHEN len(string_split(line, chr(9))) <> 3 OR string_split(line, chr(9))[3] <> '' THEN 'fields'
    WHEN NOT regexp_full_match(string_split(line, chr(9))[1], '[^ ]+ [^ ]+ [^ ]+') THEN 'words'
    WHEN NOT regexp_full_match(string_split(line, chr(9))[2], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)(E[+-]?[0-9]+)?')
         OR NOT isfinite(TRY_CAST(string_split(line, chr(9))[2] AS DOUBLE)) THEN 'prob'
  END AS reason FROM model_lines)
WHERE reason IS NOT NULL
"""
BAD_COUNT_LINES_SQL = r"""
SELECT order_n, line, reason FROM (
  SELECT order_n, line, CASE
    WHEN strpos(line, chr(9)) = 0 THEN 'no_tab'
    WHEN NOT regexp_full_match(substr(line, strpos(line, chr(9)) + 1), '[0-9]+')
         OR coalesce(TRY_CAST(substr(line, strpos(line, chr(9)) + 1) AS BIGINT), 0) < 1 THEN 'count'
    WHEN strpos(line, chr(9)) = 1 THEN 'empty_key'
    WHEN substr(line, 1, strpos(line, chr(9)) - 1) = '@6xrY~' AND order_n <> 1 THEN 'total_misplaced'
    WHEN substr(line, 1, strpos(line, chr(9)) - 1) <> '@6xrY~'
         AND NOT (regexp_full_match(substr(line, 1, strpos(line, chr(9)) - 1), '[^ ]+( [^ ]+)*')
                  AND len(string_split(substr(line, 1, strpos(line, chr(9)) - 1), ' ')) = order_n) THEN 'words'
  END AS reason FROM count_lines)
WHERE reason IS NOT NULL
"""
INCOMPLETE_SAVED_TRIGRAMS_SQL = f"""
WITH {SAVED_COUNTS_CTE},
tri AS (SELECT ngram, split_part(ngram, ' ', 1) AS w1, split_part(ngram, ' ', 2) AS w2, split_part(ngram, ' ', 3) AS w3 FROM t),
f AS (SELECT tri.ngram,
             NOT EXISTS (SELECT 1 FROM u WHERE u.ngram = tri.w2) AS missing_c1,
             NOT EXISTS (SELECT 1 FROM u WHERE u.ngram = tri.w3) AS missing_n1,
             NOT EXISTS (SELECT 1 FROM b WHERE b.ngram = tri.w1 || ' ' || tri.w2) AS missing_c2,
             NOT EXISTS (SELECT 1 FROM b WHERE b.ngram = tri.w2 || ' ' || tri.w3) AS missing_n2
      FROM tri)
SELECT * FROM f WHERE missing_c1 OR missing_n1 OR missing_c2 OR missing_n2
"""
SAVED_COUNT_ROWS_SQL = r"""
SELECT order_n, CASE WHEN strpos(line, chr(9)) > 0 THEN substr(line, 1, strpos(line, chr(9)) - 1) ELSE line END AS ngram,
       CASE WHEN strpos(line, chr(9)) > 0 AND regexp_full_match(substr(line, strpos(line, chr(9)) + 1), '[+-]?[0-9]+')
            THEN TRY_CAST(substr(line, strpos(line, chr(9)) + 1) AS BIGINT) END AS cnt
FROM count_lines WHERE (CASE WHEN strpos(line, chr(9)) > 0 THEN substr(line, 1, strpos(line, chr(9)) - 1) ELSE line END) <> '@6xrY~'
"""
SAVED_CORPUS_TOTAL_SQL = f"WITH {SAVED_COUNTS_CTE} SELECT c0 FROM tot"

# Corpus records: filter, projection, split, lookup and the record checks.
ACCEPTED_TRIGRAM_RECORDS_SQL = f"""
SELECT rec_id, ngram, year, occurrences, pages, books FROM gram3_records WHERE regexp_full_match(ngram, '{_P3}')
"""
PROJECTED_TRIGRAM_RECORDS_SQL = f"""
SELECT rtrim(ngram, ' ') AS ngram, occurrences FROM gram3_records
WHERE regexp_full_match(ngram, '{_P3}') AND occurrences >= 0
"""
SPLIT_TRIGRAMS_SQL = f"""
SELECT ngram, split_part(ngram, ' ', 1) AS w1, split_part(ngram, ' ', 2) AS w2, split_part(ngram, ' ', 3) AS w3,
       split_part(ngram, ' ', 1) || ' ' || split_part(ngram, ' ', 2) AS context,
       split_part(ngram, ' ', 2) || ' ' || split_part(ngram, ' ', 3) AS suffix
FROM (SELECT DISTINCT rtrim(ngram, ' ') AS ngram FROM gram3_records WHERE regexp_full_match(ngram, '{_P3}'))
"""
HOT_TRIGRAM_RECORDS_SQL = """
SELECT rec_id, ngram, year, occurrences, pages, books FROM gram3_records WHERE ngram = 'דמ דמ דמ'
"""
TRIGRAM_UNIGRAM_LOOKUPS_SQL = f"""
WITH {CORPUS_COUNTS_CTE}
SELECT t.ngram, u1.cnt AS c1, u2.cnt AS n1 FROM t
LEFT JOIN u u1 ON u1.ngram = split_part(t.ngram, ' ', 2) LEFT JOIN u u2 ON u2.ngram = split_part(t.ngram, ' ', 3)
"""
TRIGRAM_BIGRAM_LOOKUPS_SQL = f"""
WITH {CORPUS_COUNTS_CTE}
SELECT t.ngram, b1.cnt AS c2, b2.cnt AS n2 FROM t
LEFT JOIN b b1 ON b1.ngram = split_part(t.ngram, ' ', 1) || ' ' || split_part(t.ngram, ' ', 2)
LEFT JOIN b b2 ON b2.ngram = split_part(t.ngram, ' ', 2) || ' ' || split_part(t.ngram, ' ', 3)
"""
TRIGRAM_COUNTS_WITH_TOTAL_SQL = f"""
WITH {CORPUS_COUNTS_CTE}
SELECT t.ngram, t.cnt AS n3, (SELECT CAST(coalesce(sum(recs), 0) AS BIGINT) FROM u) AS c0 FROM t
"""
CORPUS_TOTALS_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS c0_records, CAST(coalesce(sum(occurrences), 0) AS BIGINT) AS c0_tokens
FROM gram1_records WHERE regexp_full_match(ngram, '{_P1}') AND occurrences >= 0
"""
FILTER_ACCEPTANCE_SQL = " UNION ALL ".join(
    f"""SELECT {n} AS order_n, count(*) AS records,
       count(*) FILTER (WHERE regexp_full_match(ngram, '{p}') AND occurrences >= 0) AS accepted,
       count(*) FILTER (WHERE regexp_full_match(ngram, '{p}') AND (occurrences IS NULL OR occurrences < 0)) AS malformed,
       count(*) FILTER (WHERE NOT regexp_full_match(ngram, '{p}')) AS rejected
FROM gram{n}_records"""
    for n, p in ((1, _P1), (2, _P2), (3, _P3))
)
MALFORMED_RECORDS_SQL = " UNION ALL ".join(
    f"""SELECT {n} AS order_n, rec_id, ngram, occurrences FROM gram{n}_records
WHERE regexp_full_match(ngram, '{p}') AND (occurrences IS NULL OR occurrences < 0)"""
    for n, p in ((1, _P1), (2, _P2), (3, _P3))
)
REPEATED_RECORD_KEYS_SQL = " UNION ALL ".join(
    f"""SELECT {n} AS order_n, rec_id, count(*) AS copies,
       count(DISTINCT {{'n': ngram, 'y': year, 'o': occurrences, 'p': pages, 'b': books}}) = 1 AS identical
FROM gram{n}_records GROUP BY rec_id HAVING count(*) > 1"""
    for n in (1, 2, 3)
)
TOP_WORDS_SQL = f"""
WITH {CORPUS_COUNTS_CTE}
SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY cnt DESC, ngram) AS INTEGER) AS rank, ngram, cnt FROM u) WHERE rank <= 100
"""

# Reports over the model from saved counts (ties reduced: CTE m).
TOP_FIVE_NEXT_WORDS_SQL = f"""
{_FROM_COUNTS}
SELECT w1, w2, rank, w3, prob FROM (
  SELECT w1, w2, w3, prob, CAST(row_number() OVER (PARTITION BY w1, w2 ORDER BY prob DESC, w3) AS INTEGER) AS rank FROM m)
WHERE rank <= 5
"""
RANKED_MODEL_SQL = f"""
{_FROM_COUNTS}
SELECT w1, w2, w3, prob, CAST(row_number() OVER (PARTITION BY w1, w2 ORDER BY prob DESC, w3) AS INTEGER) AS rank FROM m
"""
CONTEXT_SUMMARY_SQL = f"""
{_FROM_COUNTS}
SELECT w1, w2, count(*) AS n_words, sum(prob) AS score_sum,
       arg_min(w3, (-prob, w3)) AS best_w3, max(prob) AS best_prob
FROM m GROUP BY w1, w2
"""
HOT_CONTEXT_NEXT_WORDS_SQL = f"""
{_FROM_COUNTS}
SELECT w3, prob, CAST(row_number() OVER (ORDER BY prob DESC, w3) AS INTEGER) AS rank FROM m WHERE w1 = 'דמ' AND w2 = 'דמ'
"""
SAVED_VERSUS_REBUILT_MODEL_SQL = f"""
{_FROM_COUNTS}, {_MODEL_ROWS},
old AS (SELECT w1, w2, w3, max(prob) AS prob FROM (
          SELECT w1, w2, min(w3) AS w3, prob FROM mr WHERE w1 IS NOT NULL AND isfinite(prob) GROUP BY w1, w2, prob)
        GROUP BY w1, w2, w3),
d AS (SELECT coalesce(o.w1, n.w1) AS w1, coalesce(o.w2, n.w2) AS w2, coalesce(o.w3, n.w3) AS w3,
             o.prob AS old_prob, n.prob AS new_prob,
             CASE WHEN o.prob IS NULL THEN 'added' WHEN n.prob IS NULL THEN 'removed'
                  WHEN abs(o.prob - n.prob) > 1e-12 * abs(n.prob) THEN 'changed' END AS change
      FROM old o FULL OUTER JOIN m n ON o.w1 = n.w1 AND o.w2 = n.w2 AND o.w3 = n.w3)
SELECT * FROM d WHERE change IS NOT NULL
"""

# Evaluation: model from records up to 1990, best word per context tested on later trigrams.
_TRAIN_COUNTS = CORPUS_COUNTS_CTE.replace("AND occurrences >= 0", "AND occurrences >= 0 AND year <= 1990")
NEXT_WORD_ACCURACY_SQL = f"""
WITH {_TRAIN_COUNTS},
tot AS (SELECT coalesce(sum(recs), 0) AS c0 FROM u),
{SCORED_CTE},
best AS (SELECT w1, w2, arg_min(w3, (-prob, w3)) AS predicted FROM p GROUP BY w1, w2),
test AS (SELECT split_part(g, ' ', 1) AS w1, split_part(g, ' ', 2) AS w2, split_part(g, ' ', 3) AS w3, sum(occurrences) AS occ
         FROM (SELECT rtrim(ngram, ' ') AS g, occurrences FROM gram3_records
               WHERE regexp_full_match(ngram, '{_P3}') AND occurrences >= 0 AND year > 1990) GROUP BY g)
SELECT CAST(coalesce(sum(occ), 0) AS BIGINT) AS test_occurrences,
       CAST(coalesce(sum(occ) FILTER (WHERE predicted IS NOT NULL), 0) AS BIGINT) AS covered,
       CAST(coalesce(sum(occ) FILTER (WHERE predicted = test.w3), 0) AS BIGINT) AS correct,
       CASE WHEN coalesce(sum(occ), 0) > 0 THEN coalesce(sum(occ) FILTER (WHERE predicted = test.w3), 0) / sum(occ) END AS accuracy
FROM test LEFT JOIN best USING (w1, w2)
"""
BEST_WORD_CHANGES_WITH_TOKEN_TOTAL_SQL = f"""
WITH {CORPUS_COUNTS_CTE},
tot AS (SELECT coalesce(sum(recs), 0) AS c0 FROM u),
{SCORED_CTE},
r AS (SELECT w1, w2, arg_min(w3, (-prob, w3)) AS best FROM p GROUP BY w1, w2)
SELECT r.w1, r.w2, r.best AS best_records, tk.best AS best_tokens FROM r JOIN (
  WITH {CORPUS_COUNTS_CTE},
  tot AS (SELECT coalesce(sum(cnt), 0) AS c0 FROM u),
  {SCORED_CTE}
  SELECT w1, w2, arg_min(w3, (-prob, w3)) AS best FROM p GROUP BY w1, w2) tk
ON r.w1 = tk.w1 AND r.w2 = tk.w2 WHERE r.best <> tk.best
"""

# Deliveries.
VALID_DELIVERY_RECORDS_SQL = f"""
WITH {_DELIVERY_FIELDS}
SELECT rec_id, order_n, rtrim(f[1], ' ') AS ngram, CAST(f[2] AS INTEGER) AS year, CAST(f[3] AS BIGINT) AS occurrences,
       CAST(f[4] AS BIGINT) AS pages, CAST(f[5] AS BIGINT) AS books
FROM dl WHERE len(f) = 5 AND {_DELIVERY_NGRAM_OK} AND {_INT_OK.format(x='f[2]')} AND {_LONG_OK.format(x='f[3]')}
          AND {_LONG_OK.format(x='f[4]')} AND {_LONG_OK.format(x='f[5]')}
"""
QUARANTINED_DELIVERY_LINES_SQL = f"""
WITH {_DELIVERY_FIELDS}
SELECT * FROM (SELECT rec_id, order_n, CASE
    WHEN len(f) <> 5 THEN 'fields'
    WHEN NOT {_DELIVERY_NGRAM_OK} THEN 'ngram'
    WHEN NOT ({_INT_OK.format(x='f[2]')} AND {_LONG_OK.format(x='f[3]')} AND {_LONG_OK.format(x='f[4]')} AND {_LONG_OK.format(x='f[5]')}) THEN 'number'
  END AS reason, line FROM dl)
WHERE reason IS NOT NULL
"""
DELIVERY_COUNTS_SQL = f"""
WITH {_COUNTING_LINES}
SELECT order_n, ngram, CAST(sum(occ) AS BIGINT) AS cnt FROM cnt_lines GROUP BY 1, 2
UNION ALL SELECT 1, '@6xrY~', CAST(count(*) AS BIGINT) FROM cnt_lines WHERE order_n = 1
"""
_MERGED = f"""{_COUNTING_LINES},
once AS (SELECT DISTINCT order_n, line, ngram, occ FROM cnt_lines),
old AS (SELECT order_n, CASE WHEN strpos(line, chr(9)) > 0 THEN substr(line, 1, strpos(line, chr(9)) - 1) ELSE line END AS ngram,
               CASE WHEN strpos(line, chr(9)) > 0 AND regexp_full_match(substr(line, strpos(line, chr(9)) + 1), '[+-]?[0-9]+')
                    THEN TRY_CAST(substr(line, strpos(line, chr(9)) + 1) AS BIGINT) END AS cnt FROM count_lines),
merged AS (SELECT order_n, ngram, CAST(sum(cnt) AS BIGINT) AS cnt FROM (
             SELECT order_n, ngram, cnt FROM old WHERE ngram <> '' AND cnt IS NOT NULL
             UNION ALL SELECT order_n, ngram, occ FROM once
             UNION ALL SELECT 1, '@6xrY~', count(*) FROM once WHERE order_n = 1) GROUP BY 1, 2)"""
MERGED_COUNTS_SQL = f"WITH {_MERGED} SELECT order_n, ngram, cnt FROM merged"
MERGED_COUNTS_MODEL_SQL = f"""
WITH {_MERGED},
sc AS (SELECT * FROM merged WHERE ngram <> '@6xrY~' AND regexp_full_match(ngram, '[^ ]+( [^ ]+)*')
         AND length(ngram) - length(replace(ngram, ' ', '')) + 1 = order_n),
u AS (SELECT ngram, cnt FROM sc WHERE order_n = 1),
b AS (SELECT ngram, cnt FROM sc WHERE order_n = 2),
t AS (SELECT ngram, cnt FROM sc WHERE order_n = 3),
tot AS (SELECT coalesce(sum(cnt), 0) AS c0 FROM merged WHERE order_n = 1 AND ngram = '@6xrY~'),
{SCORED_CTE}
SELECT row_number() OVER (ORDER BY w1, w2, prob DESC) AS pos, w1, w2, w3, prob FROM m
"""
DELIVERY_TRIGRAM_SCORES_SQL = f"""
WITH {_COUNTING_LINES}, {SAVED_COUNTS_CTE},
dt AS (SELECT DISTINCT ngram FROM cnt_lines WHERE order_n = 3),
s AS (SELECT dt.ngram, split_part(dt.ngram, ' ', 1) AS w1, split_part(dt.ngram, ' ', 2) AS w2, split_part(dt.ngram, ' ', 3) AS w3
      FROM dt),
w AS (SELECT s.*, tot.c0, u1.cnt AS c1, u2.cnt AS n1, b1.cnt AS c2, b2.cnt AS n2, t.cnt AS n3
      FROM s LEFT JOIN u u1 ON u1.ngram = s.w2 LEFT JOIN u u2 ON u2.ngram = s.w3
      LEFT JOIN b b1 ON b1.ngram = s.w1 || ' ' || s.w2 LEFT JOIN b b2 ON b2.ngram = s.w2 || ' ' || s.w3
      LEFT JOIN t ON t.ngram = s.ngram CROSS JOIN tot),
k AS (SELECT *, (log10(n2 + 1) + 1) / (log10(n2 + 1) + 2) AS k2, (log10(n3 + 1) + 1) / (log10(n3 + 1) + 2) AS k3 FROM w)
SELECT w1, w2, w3,
       CASE WHEN c0 > 0 AND c1 > 0 AND c2 > 0 AND n1 IS NOT NULL AND n2 IS NOT NULL AND n3 IS NOT NULL
            THEN k3 * n3 / c2 + (1 - k3) * k2 * n2 / c1 + (1 - k3) * (1 - k2) * n1 / c0 END AS prob
FROM k
"""
SEQUENCEFILE_LINES_SQL = "SELECT line FROM corpus_lines"
LENIENT_DELIVERY_RECORDS_SQL = """
WITH dl AS (SELECT rec_id, string_split(line, chr(9)) AS f FROM corpus_lines)
SELECT rec_id, f[1] AS ngram,
  CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS INTEGER) END AS year,
  CASE WHEN regexp_full_match(f[3], '[+-]?[0-9]+') THEN TRY_CAST(f[3] AS BIGINT) END AS occurrences,
  CASE WHEN regexp_full_match(f[4], '[+-]?[0-9]+') THEN TRY_CAST(f[4] AS BIGINT) END AS pages,
  CASE WHEN regexp_full_match(f[5], '[+-]?[0-9]+') THEN TRY_CAST(f[5] AS BIGINT) END AS books
FROM dl
"""

# Query name -> the SQL stating its result, for the tests that compare each job with DuckDB.
ORACLES = {
    "build_model": NEXT_WORD_TABLE_SQL,
    "build_model_keep_ties": NEXT_WORD_TABLE_WITH_TIES_SQL,
    "build_model_token_total": NEXT_WORD_TABLE_TOKEN_TOTAL_SQL,
    "model_from_counts": NEXT_WORD_TABLE_FROM_COUNTS_SQL,
    "resume_model_build": NEXT_WORD_TABLE_SQL,
    "filter_valid_ngrams": ACCEPTED_TRIGRAM_RECORDS_SQL,
    "project_occurrences": PROJECTED_TRIGRAM_RECORDS_SQL,
    "split_trigram": SPLIT_TRIGRAMS_SQL,
    "lookup_ngram": HOT_TRIGRAM_RECORDS_SQL,
    "join_unigram_counts": TRIGRAM_UNIGRAM_LOOKUPS_SQL,
    "attach_corpus_total": TRIGRAM_COUNTS_WITH_TOTAL_SQL,
    "join_bigram_counts": TRIGRAM_BIGRAM_LOOKUPS_SQL,
    "corpus_total": CORPUS_TOTALS_SQL,
    "drop_incomplete": COMPLETE_SAVED_TRIGRAMS_SQL,
    "interpolation_weights": SAVED_TRIGRAM_WEIGHTS_SQL,
    "filter_acceptance_stats": FILTER_ACCEPTANCE_SQL,
    "malformed_records": MALFORMED_RECORDS_SQL,
    "duplicate_records": REPEATED_RECORD_KEYS_SQL,
    "incomplete_trigrams": INCOMPLETE_SAVED_TRIGRAMS_SQL,
    "dropped_tie_rows": TIE_DROPPED_MODEL_LINES_SQL,
    "unusual_scores": UNUSUAL_MODEL_SCORES_SQL,
    "validate_count_lines": BAD_COUNT_LINES_SQL,
    "validate_model_lines": BAD_MODEL_LINES_SQL,
    "ingest_corpus_lines": VALID_DELIVERY_RECORDS_SQL,
    "corpus_line_quarantine": QUARANTINED_DELIVERY_LINES_SQL,
    "count_delivery_lines_job": DELIVERY_COUNTS_SQL,
    "merge_delivery_counts": MERGED_COUNTS_SQL,
    "refresh_model_after_merge": MERGED_COUNTS_MODEL_SQL,
    "score_delivery_trigrams": DELIVERY_TRIGRAM_SCORES_SQL,
    "top_next_words": TOP_FIVE_NEXT_WORDS_SQL,
    "model_with_rank": RANKED_MODEL_SQL,
    "context_summary": CONTEXT_SUMMARY_SQL,
    "next_words_for_context": HOT_CONTEXT_NEXT_WORDS_SQL,
    "top_words": TOP_WORDS_SQL,
    "model_diff": SAVED_VERSUS_REBUILT_MODEL_SQL,
    "next_word_accuracy": NEXT_WORD_ACCURACY_SQL,
    "c0_mode_rank_changes": BEST_WORD_CHANGES_WITH_TOKEN_TOTAL_SQL,
}

# Yearly n-gram records derived from documents: lower-cased letter runs and runs of other
# non-space characters, n consecutive tokens joined by a space, year 2000 + doc_id mod 10.
DOCUMENT_RECORDS_SQL = r"""
WITH tok AS (SELECT doc_id, CAST(2000 + doc_id % 10 AS INTEGER) AS year,
                    coalesce(regexp_extract_all(lower(text), '\p{L}+|[^\p{L} \t\r\n]+'), []) AS t FROM documents),
g AS (SELECT n, doc_id, year, array_to_string(t[i:i+n-1], ' ') AS ngram
      FROM tok, (VALUES (1), (2), (3)) v(n), LATERAL (SELECT unnest(generate_series(1, len(t) - n + 1)) AS i)
      WHERE len(t) >= n)
SELECT CAST(n AS INTEGER) AS n, ngram, year, count(*) AS occurrences, count(DISTINCT doc_id) AS pages,
       count(DISTINCT doc_id) AS books
FROM g GROUP BY 1, 2, 3
"""
# The sorted next-word table from document-derived records, words of two or more letters of any script.
DOCUMENTS_NEXT_WORD_TABLE_SQL = f"""
WITH r AS ({DOCUMENT_RECORDS_SQL}),
u AS (SELECT ngram, CAST(sum(occurrences) AS BIGINT) AS cnt, count(*) AS recs FROM r
      WHERE n = 1 AND regexp_full_match(ngram, '\\p{{L}}{{2,}}') GROUP BY 1),
b AS (SELECT ngram, CAST(sum(occurrences) AS BIGINT) AS cnt FROM r
      WHERE n = 2 AND regexp_full_match(ngram, '\\p{{L}}{{2,}} \\p{{L}}{{2,}}') GROUP BY 1),
t AS (SELECT ngram, CAST(sum(occurrences) AS BIGINT) AS cnt FROM r
      WHERE n = 3 AND regexp_full_match(ngram, '\\p{{L}}{{2,}} \\p{{L}}{{2,}} \\p{{L}}{{2,}}') GROUP BY 1),
tot AS (SELECT coalesce(sum(recs), 0) AS c0 FROM u),
{SCORED_CTE}
SELECT row_number() OVER (ORDER BY w1, w2, prob DESC) AS pos, w1, w2, w3, prob FROM m
"""

# A next word for each word pair of the delivery: from trigrams, else from pairs, else the most frequent word.
SUGGESTED_NEXT_WORDS_SQL = f"""
WITH {SAVED_COUNTS_CTE}, {SCORED_CTE}, {_COUNTING_LINES},
asked AS (SELECT DISTINCT split_part(ngram, ' ', 1) AS w1, split_part(ngram, ' ', 2) AS w2 FROM cnt_lines WHERE order_n = 2),
third AS (SELECT w1, w2, w3 FROM p QUALIFY row_number() OVER (PARTITION BY w1, w2 ORDER BY prob DESC, w3) = 1),
second AS (SELECT split_part(ngram, ' ', 1) AS w2, split_part(ngram, ' ', 2) AS x FROM b
           QUALIFY row_number() OVER (PARTITION BY split_part(ngram, ' ', 1) ORDER BY cnt DESC, ngram) = 1),
top AS (SELECT max(ngram) AS x FROM (SELECT ngram FROM u ORDER BY cnt DESC, ngram LIMIT 1))
SELECT a.w1, a.w2, coalesce(w3, second.x, top.x) AS next_word,
       CASE WHEN w3 IS NOT NULL THEN 3 WHEN second.x IS NOT NULL THEN 2 WHEN top.x IS NOT NULL THEN 1 END AS level
FROM asked a LEFT JOIN third USING (w1, w2) LEFT JOIN second ON second.w2 = a.w2 CROSS JOIN top
"""

# Phrases that grow by the best next word of their last two words; seen holds the pairs passed so far.
PHRASE_COMPLETIONS_SQL = f"""
WITH RECURSIVE {SAVED_COUNTS_CTE}, {SCORED_CTE},
best AS MATERIALIZED (SELECT w1, w2, w3 FROM p QUALIFY row_number() OVER (PARTITION BY w1, w2 ORDER BY prob DESC, w3) = 1),
grow AS (SELECT w1, w2, w2 AS e1, w3 AS e2, w3 AS completion, [w1 || ' ' || w2] AS seen FROM best
         UNION ALL
         SELECT g.w1, g.w2, g.e2, n.w3, completion || ' ' || n.w3, list_append(seen, e1 || ' ' || e2)
         FROM grow g JOIN best n ON n.w1 = g.e1 AND n.w2 = g.e2 WHERE NOT list_contains(seen, e1 || ' ' || e2))
SELECT w1, w2, arg_max(completion, len(seen)) AS completion FROM grow GROUP BY w1, w2
"""

ORACLES["suggest_next_words"] = SUGGESTED_NEXT_WORDS_SQL
ORACLES["phrase_completions"] = PHRASE_COMPLETIONS_SQL

# Interpolated Kneser-Ney probabilities and back-off weights of the saved trigrams, discount 0.75.
KNESER_NEY_TABLE_SQL = f"""
WITH {SAVED_COUNTS_CTE},
r3 AS (SELECT split_part(ngram, ' ', 1) AS w1, split_part(ngram, ' ', 2) AS w2, split_part(ngram, ' ', 3) AS w3, cnt AS v
       FROM t WHERE cnt >= 1),
r2 AS (SELECT w2, w3, count(DISTINCT w1) AS v FROM r3 GROUP BY ALL),
r1 AS (SELECT w3, count(DISTINCT w2) AS v FROM r2 GROUP BY ALL),
p1 AS (SELECT w3, v / sum(v) OVER () AS p FROM r1),
p2 AS (SELECT r2.w2, w3, (r2.v - 0.75) / s + 0.75 * k / s * p AS p, 0.75 * k / s AS b
       FROM r2 JOIN (SELECT w2, sum(v) AS s, count(*) AS k FROM r2 GROUP BY 1) USING (w2) JOIN p1 USING (w3))
SELECT '' AS context, w3 AS word, p AS prob, CAST(NULL AS DOUBLE) AS backoff FROM p1
UNION ALL SELECT w2, w3, p, b FROM p2
UNION ALL SELECT r3.w1 || ' ' || r3.w2, r3.w3, (r3.v - 0.75) / s + 0.75 * k / s * p2.p, 0.75 * k / s
FROM r3 JOIN (SELECT w1, w2, sum(v) AS s, count(*) AS k FROM r3 GROUP BY 1, 2) USING (w1, w2) JOIN p2 ON p2.w2 = r3.w2 AND p2.w3 = r3.w3
"""
