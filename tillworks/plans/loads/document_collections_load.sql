SELECT * FROM product_docs
