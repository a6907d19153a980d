-- uses: request_facts
WITH agents AS (
    SELECT product, bytes, nullif(nullif(lower(trim(user_agent, ' ')), ''), '-') AS agent,
        CASE WHEN agent IS NULL THEN 'unknown' WHEN regexp_matches(agent, 'bot|crawl|spider') THEN 'robot'
            WHEN contains(agent, 'mobile') THEN 'mobile' ELSE 'other' END AS agent_kind,
        regexp_split_to_array(agent, '[/ ]')[1] AS agent_family
    FROM request_facts
)
SELECT product, agent_kind, agent_family, count(*) AS requests, sum(bytes)::BIGINT AS total_bytes,
    count(*) / sum(count(*)) OVER (PARTITION BY product) AS share
FROM agents GROUP BY product, agent_kind, agent_family
