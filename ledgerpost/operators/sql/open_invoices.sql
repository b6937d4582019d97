-- The invoices on which more was billed than paid.
SELECT *, inv_total::DECIMAL(28, 4) - inv_paid AS unpaid
FROM inv_head
WHERE inv_total > inv_paid
