SELECT agency, count(*) AS delivery_count, count(*) FILTER (complete) AS complete_count,
       count(*) FILTER (unchanged) AS unchanged_count, count(*) FILTER (failed) AS failed_count,
       max(fetched_at) FILTER (complete) AS checkpoint_at, arg_max(failed, fetched_at)
           AS needs_retry
FROM (SELECT agency, fetched_at, bool_and(status = 'written') AS complete,
             bool_and(status = 'unchanged') AS unchanged, bool_or(status = 'rejected') AS failed
      FROM transit_ingest
      GROUP BY ALL)
GROUP BY agency
