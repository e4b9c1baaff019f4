SELECT DISTINCT * FROM purchases WHERE purchased_at BETWEEN TIMESTAMP '2025-05-01' AND TIMESTAMP '2026-06-01'
