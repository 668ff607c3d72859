-- Violations per audit and rule (or history / table name, or '' when an audit has neither).
SELECT 'audit_references' AS audit, rule, count(*) AS violations FROM {{audit_references}} AS q GROUP BY rule
UNION ALL SELECT 'audit_unique_keys', table_name, count(*) FROM {{audit_unique_keys}} AS q GROUP BY table_name
UNION ALL SELECT 'audit_required_fields', history, count(*) FROM {{audit_required_fields}} AS q GROUP BY history
UNION ALL SELECT 'audit_history_order', '', count(*) FROM {{audit_history_order}} AS q HAVING count(*) > 0
UNION ALL SELECT 'audit_temporal_consistency', rule, count(*) FROM {{audit_temporal_consistency}} AS q GROUP BY rule
UNION ALL SELECT 'audit_redundancy', history, count(*) FROM {{audit_redundancy}} AS q GROUP BY history
UNION ALL SELECT 'audit_deletion_status', rule, count(*) FROM {{audit_deletion_status}} AS q GROUP BY rule
UNION ALL SELECT 'audit_registration_chain', '', count(*) FROM {{audit_registration_chain}} AS q HAVING count(*) > 0
UNION ALL SELECT 'audit_migration_alternation', '', count(*) FROM {{audit_migration_alternation}} AS q
          HAVING count(*) > 0
UNION ALL SELECT 'audit_address_completeness', rule, count(*) FROM {{audit_address_completeness}} AS q GROUP BY rule
UNION ALL SELECT 'audit_address_moves', '', count(*) FROM {{audit_address_moves}} AS q HAVING count(*) > 0
UNION ALL SELECT 'audit_shared_identifiers', '', count(*) FROM {{audit_shared_identifiers}} AS q HAVING count(*) > 0
