-- Commits below the highest position saved before them.
SELECT commit_id, group_name, topic, partition_no, committed_at, next_offset,
       max(next_offset) OVER (PARTITION BY group_name, topic, partition_no ORDER BY commit_id) AS highest_before,
       highest_before - next_offset AS rewound_by
FROM commits
WHERE next_offset IS NOT NULL
QUALIFY rewound_by > 0
