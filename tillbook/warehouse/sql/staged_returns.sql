SELECT *, coalesce(return_condition IN ('Damaged', 'Unsellable'), false) AS return_loss_flag
FROM fact_return
