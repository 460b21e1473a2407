-- Passes the smallest film id along the links until no film learns of a smaller one.
WITH RECURSIVE label AS (
    SELECT inventory_id, film_id FROM inventory_snapshot
    UNION SELECT inventory_id, film_id FROM inventory
), link AS (
    SELECT DISTINCT one.film_id, other.film_id AS neighbour
    FROM label AS one JOIN label AS other USING (inventory_id)
), member (film_id, group_id) USING KEY (film_id) AS (
    SELECT DISTINCT film_id, film_id FROM label
    UNION ALL
    SELECT neighbour, min(member.group_id)
    FROM member
    JOIN link USING (film_id)
    JOIN recurring.member AS known ON known.film_id = neighbour
    WHERE member.group_id < known.group_id
    GROUP BY neighbour
)
SELECT film_id, group_id, film_count, copy_count
FROM member
JOIN (SELECT group_id, count(DISTINCT film_id) AS film_count,
             count(DISTINCT inventory_id) AS copy_count
      FROM member JOIN label USING (film_id) GROUP BY group_id) USING (group_id)
