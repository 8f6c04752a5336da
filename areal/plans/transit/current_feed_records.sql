-- The data records of each agency's newest acceptable file of each member.
SELECT agency, fetched_at, member_name, header, unnest(records) AS cells
FROM (SELECT * FROM feed_members
      WHERE acceptable
      QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY agency, member_name))
