-- request demand by book
SELECT isbn, count(*) AS requests, count(DISTINCT member_id) AS members,
       min(requested_at) AS first_requested, max(requested_at) AS last_requested
FROM checkout_requests WHERE isbn IS NOT NULL GROUP BY isbn
