SELECT source_table, operate_type, seq AS rule_seq,
       sink_type, sink_table, sink_columns, sink_pk, sink_extend,
       EXISTS (SELECT 1 FROM rule_changes d
               WHERE d.op = 'd' AND d.seq > r.seq
                 AND d.source_table = r.source_table AND d.operate_type = r.operate_type) AS is_deleted
FROM rule_changes r
WHERE op <> 'd'
QUALIFY seq = max(seq) OVER (PARTITION BY source_table, operate_type)
