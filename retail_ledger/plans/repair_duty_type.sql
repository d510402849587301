-- Line duty recomputed for every sales row matching the POS view.
WITH pd AS (
  SELECT drawer, seq, line_no, min(CASE WHEN upper(duty_type) = 'DUTYFREE' THEN 'DF' ELSE 'DP' END) AS pos_duty
  FROM pos_lines GROUP BY 1, 2, 3
)
SELECT s.txn_key, s.line_no, pd.pos_duty AS duty_type
FROM store_sales s JOIN pd ON pd.drawer = s.drawer AND pd.seq = s.seq AND pd.line_no = s.line_no
