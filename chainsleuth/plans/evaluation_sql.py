"""Reference SQL (DuckDB dialect) for the evaluation jobs over stored model outputs."""

_LABELLED = """
labelled AS (
  SELECT s.*, CAST(l.sus_tx IS NOT NULL AS INTEGER) AS actual
  FROM scored_txs s LEFT JOIN (SELECT DISTINCT sus_tx FROM suspect_list WHERE sus_tx IS NOT NULL) l
    ON l.sus_tx = s.transaction_hash
)
"""

OUTCOME_LABEL_SQL = "WITH " + _LABELLED + """
SELECT run_id, fold, source_file, transaction_hash, actual,
       CASE WHEN predicted = 1 AND actual = 1 THEN 'TP' WHEN predicted = 1 AND actual = 0 THEN 'FP'
            WHEN predicted = 0 AND actual = 0 THEN 'TN' ELSE 'Other' END AS outcome
FROM labelled
"""

OUTCOME_COUNTS_SQL = f"SELECT run_id, source_file, outcome, count(*) AS n FROM ({OUTCOME_LABEL_SQL}) GROUP BY ALL"

FOLD_METRICS_SQL = "WITH " + _LABELLED + """,
m AS (
  SELECT run_id, fold, count(*) AS total, count(*) FILTER (WHERE predicted = actual) AS matching,
         count(*) FILTER (WHERE actual = 1) AS actual_attacks, count(*) FILTER (WHERE predicted = 1) AS predicted_attacks,
         count(*) FILTER (WHERE predicted = 1 AND actual = 1) AS tp, count(*) FILTER (WHERE predicted = 1 AND actual = 0) AS fp,
         count(*) FILTER (WHERE predicted = 0 AND actual = 1) AS fn
  FROM labelled GROUP BY run_id, fold
)
SELECT *, 100.0 * matching / total AS accuracy_pct,
       CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2.0 * tp / (2 * tp + fp + fn) END AS f1
FROM m
"""

FOLD_METRICS_MEAN_SQL = f"""
SELECT run_id, count(*) AS n_folds, avg(accuracy_pct) AS mean_accuracy_pct, avg(f1) AS mean_f1
FROM ({FOLD_METRICS_SQL}) GROUP BY run_id
"""

IMPORTANCE_MEAN_SQL = """
SELECT run_id, feature, n_folds, mean_importance,
       CAST(rank() OVER (PARTITION BY run_id ORDER BY mean_importance DESC) AS INTEGER) AS rank
FROM (SELECT run_id, feature, count(*) AS n_folds, avg(importance) AS mean_importance FROM fold_importances GROUP BY ALL)
"""

ROC_CURVE_SQL = "WITH " + _LABELLED + """,
t AS (SELECT run_id, sum(actual) AS p, count(*) - sum(actual) AS n FROM labelled GROUP BY run_id),
th AS (SELECT DISTINCT run_id, score FROM labelled)
SELECT th.run_id, th.score AS threshold,
       count(*) FILTER (WHERE l.actual = 1) AS tp, count(*) FILTER (WHERE l.actual = 0) AS fp,
       CASE WHEN any_value(t.p) > 0 THEN count(*) FILTER (WHERE l.actual = 1) / any_value(t.p) END AS tpr,
       CASE WHEN any_value(t.n) > 0 THEN count(*) FILTER (WHERE l.actual = 0) / any_value(t.n) END AS fpr
FROM th JOIN labelled l ON l.run_id = th.run_id AND l.score >= th.score JOIN t ON t.run_id = th.run_id
GROUP BY th.run_id, th.score
"""

ROC_AUC_SQL = "WITH " + _LABELLED + """,
c AS (SELECT run_id, fold, count(*) FILTER (WHERE actual = 1) AS positives, count(*) FILTER (WHERE actual = 0) AS negatives
      FROM labelled GROUP BY run_id, fold),
w AS (SELECT p.run_id, p.fold,
             sum(CASE WHEN p.score > n.score THEN 1.0 WHEN p.score = n.score THEN 0.5 ELSE 0.0 END) AS wins
      FROM labelled p JOIN labelled n ON n.run_id = p.run_id AND n.fold = p.fold AND n.actual = 0
      WHERE p.actual = 1 GROUP BY p.run_id, p.fold)
SELECT c.run_id, c.fold, c.positives, c.negatives,
       CASE WHEN c.positives > 0 AND c.negatives > 0 THEN coalesce(w.wins, 0) / (c.positives * c.negatives) END AS auc
FROM c LEFT JOIN w USING (run_id, fold)
"""
