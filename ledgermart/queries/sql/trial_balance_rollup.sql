SELECT ['all', 'chapter', 'group', 'ledger'][depth + 1] AS total_level, characteristic,
       if(depth >= 1, r.chapter, NULL) AS chapter,
       if(depth >= 2, r.ledger_account[:3], NULL) AS ledger_group,
       if(depth >= 3, r.ledger_account, NULL) AS ledger_account,
       count(*) AS report_rows, sum(balance_in_total) AS balance_in_total,
       sum(turn_deb_total) AS turn_deb_total, sum(turn_cre_total) AS turn_cre_total,
       sum(balance_out_total) AS balance_out_total
FROM (SELECT *, unnest(range(4)) AS depth FROM {trial_balance}) r
GROUP BY ALL
