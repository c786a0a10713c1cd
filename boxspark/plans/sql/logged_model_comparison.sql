SELECT model, max(support) AS n_test, round(max(f1) FILTER (label = 'accuracy'), 3) AS accuracy,
       round(max(f1) FILTER (label = 'macro avg'), 3) AS f1_macro,
       round(max(auc) FILTER (scope = 'micro'), 3) AS auc_micro,
       round(max(auc) FILTER (scope = 'macro'), 3) AS auc_macro
FROM $class_report LEFT JOIN $auc_scores USING (model) GROUP BY model
