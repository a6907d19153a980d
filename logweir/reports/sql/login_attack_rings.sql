-- uses: login_attack_bursts
WITH RECURSIVE labels (client_ip, ring_id) USING KEY (client_ip) AS (
    SELECT DISTINCT client_ip, client_ip FROM login_attack_bursts
    UNION
    SELECT peer.client_ip, min(offer.ring_id)
    FROM (SELECT site, min(ring_id) AS ring_id FROM labels JOIN login_attack_bursts USING (client_ip) GROUP BY site) AS offer
    JOIN login_attack_bursts AS peer USING (site)
    JOIN recurring.labels AS known ON known.client_ip = peer.client_ip AND offer.ring_id < known.ring_id
    GROUP BY peer.client_ip
), rings AS (
    SELECT ring_id, count(DISTINCT client_ip) AS ring_clients, count(DISTINCT site) AS ring_sites,
        sum(attempts)::BIGINT AS ring_attempts
    FROM labels JOIN login_attack_bursts USING (client_ip) GROUP BY ring_id
)
SELECT * FROM labels JOIN rings USING (ring_id)
