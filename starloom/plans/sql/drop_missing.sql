SELECT * FROM shop_order_payments WHERE payment_installments IS NOT NULL
