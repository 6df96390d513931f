"""What the columns of the Silver tables hold, by column name."""

from __future__ import annotations

from collections.abc import Iterable

COLUMN_DESCRIPTIONS = {
    # keys and references
    "ORDER_ID": "Order that the row is or belongs to.",
    "LINE_ID": "Identifies one line of an order.",
    "CUSTOMER_ID": "Customer that the row is or belongs to.",
    "ADDRESS_ID": "Identifies one customer address.",
    "SHIPPING_ADDRESS_ID": "Address the order is delivered to.",
    "BILLING_ADDRESS_ID": "Address the invoice is made out to.",
    "PRODUCT_ID": "Item sold, as numbered in the item master.",
    "INVENTORY_ITEM_ID": "Identifies one item of the item master.",
    "CATEGORY_ID": "Identifies the product category.",
    "PARENT_CATEGORY_ID": "Category one level up; empty for top categories.",
    "BRAND_ID": "Identifies the product brand.",
    "REGISTRATION_SOURCE_ID": "Identifies one recorded sign-up.",
    "CAMPAIGN_ID": "Marketing campaign that the row is or is attributed to.",
    "INCIDENT_ID": "Support ticket that the row is or belongs to.",
    "INTERACTION_ID": "Identifies one contact with a customer.",
    "SURVEY_ID": "Identifies one survey sent to a customer.",
    "ORG_ID": "Selling organisation within the company.",
    "WAREHOUSE_ID": "Warehouse that ships the line.",
    "AGENT_ID": "Support agent who handled the contact.",
    # orders and lines
    "ORDER_NUMBER": "Order number shown to the customer.",
    "ORDER_DATE": "When the customer placed the order.",
    "ORDER_STATUS": "Stage of the order, from open to delivered.",
    "PAYMENT_METHOD": "How the customer pays.",
    "PAYMENT_STATUS": "Whether the order has been paid.",
    "SUBTOTAL_AMOUNT": "Sum of the lines before discount, tax and shipping.",
    "DISCOUNT_AMOUNT": "Money taken off the price.",
    "DISCOUNT_PERCENT": "Share of the price taken off, in percent.",
    "TAX_AMOUNT": "Tax included in the amount charged.",
    "SHIPPING_AMOUNT": "Delivery charge.",
    "TOTAL_AMOUNT": "Amount the customer is charged for the order.",
    "CURRENCY_CODE": "Currency of all amounts of the order.",
    "PROMISED_DATE": "Delivery date promised to the customer.",
    "SHIPPED_DATE": "When the goods left the warehouse.",
    "DELIVERED_DATE": "When the goods reached the customer.",
    "CANCELLATION_REASON": "Why the order was cancelled.",
    "ORDER_SOURCE": "Shop or app the order came through.",
    "LINE_NUMBER": "Position of the line within its order.",
    "PRODUCT_NAME": "Name of the item at the time of sale.",
    "QUANTITY": "Number of units ordered.",
    "UNIT_PRICE": "Price of one unit.",
    "LINE_AMOUNT": "Amount charged for the line.",
    "LINE_STATUS": "Stage of the line, from booked to delivered.",
    "RETURN_REASON": "Why the customer sent the goods back.",
    # items, categories, brands, cities
    "SKU": "Stock-keeping code of the item.",
    "ITEM_NAME": "Name of the item in the shop.",
    "DESCRIPTION": "Free text that describes the item or the problem.",
    "UNIT_OF_MEASURE": "Unit the item is counted in.",
    "LIST_PRICE": "Regular selling price of the item.",
    "COST": "Purchase cost of one unit.",
    "MRP": "Highest retail price allowed for the item.",
    "CATEGORY_NAME": "Category as shown in the shop.",
    "CATEGORY_CODE": "Short code of the category.",
    "LEVEL": "Depth in the category tree, starting at the top.",
    "DISPLAY_ORDER": "Position among the categories shown together.",
    "IS_ACTIVE": "Whether the record is in use.",
    "BRAND_NAME": "Brand as shown in the shop.",
    "BRAND_CODE": "Short code of the brand.",
    "BRAND_TIER": "Price class of the brand.",
    "ORIGIN_COUNTRY": "Country the brand comes from.",
    "CITY": "City, spelt as in the source.",
    "STATE": "State or province of the city.",
    "TIER": "Size class of the city; 1 is the largest.",
    "REGION": "Sales region of the city.",
    "IS_METRO": "Whether the city is a metropolitan area.",
    # customers and addresses
    "EMAIL": "Email address of the customer, as entered.",
    "PHONE": "Phone number, as entered.",
    "FIRST_NAME": "Given name of the customer.",
    "LAST_NAME": "Family name of the customer.",
    "GENDER": "Gender that the customer stated.",
    "DATE_OF_BIRTH": "Birthday of the customer.",
    "REGISTRATION_DATE": "When the customer signed up.",
    "CUSTOMER_TYPE": "Kind of customer account.",
    "STATUS": "Current state of the record in its source system.",
    "EMAIL_VERIFIED": "Whether the customer confirmed the email address.",
    "PHONE_VERIFIED": "Whether the customer confirmed the phone number.",
    "MARKETING_OPT_IN": "Whether the customer agreed to marketing messages.",
    "PREFERRED_LANGUAGE": "Language the customer wants to be addressed in.",
    "ADDRESS_TYPE": "Use of the address, such as home or office.",
    "ADDRESS_NAME": "Label the customer gave the address.",
    "STREET_LINE_1": "Street and house number.",
    "STREET_LINE_2": "Further address details, such as floor or building.",
    "LANDMARK": "Well-known place near the address.",
    "PINCODE": "Postal code of the address.",
    "COUNTRY": "Country, spelt as in the source.",
    "IS_DEFAULT": "Whether orders go to this address unless told otherwise.",
    # sign-ups and campaigns
    "CHANNEL": "Channel the contact, sign-up or campaign came through.",
    "SUB_CHANNEL": "Finer division of the campaign's channel.",
    "UTM_SOURCE": "Site that sent the visitor, from the link's tracking tags.",
    "UTM_MEDIUM": "Kind of link, from its tracking tags.",
    "UTM_CAMPAIGN": "Campaign named in the link's tracking tags.",
    "UTM_CONTENT": "Version of the advertisement, from the link's tracking tags.",
    "REFERRER_URL": "Page the visitor came from.",
    "LANDING_PAGE": "First page the visitor saw.",
    "DEVICE_TYPE": "Kind of device used to sign up.",
    "CAMPAIGN_NAME": "Campaign as named by marketing.",
    "CAMPAIGN_CODE": "Short code of the campaign.",
    "START_DATE": "First day of the campaign.",
    "END_DATE": "Last day of the campaign.",
    "TOTAL_SPEND": "Money spent on the campaign so far.",
    "CUSTOMERS_ACQUIRED": "New customers that marketing credits to the campaign.",
    # support and surveys
    "INCIDENT_NUMBER": "Ticket number shown to the customer.",
    "SUBJECT": "Headline of the ticket or contact.",
    "CATEGORY": "Topic of the ticket.",
    "SUB_CATEGORY": "Finer topic of the ticket.",
    "PRIORITY": "Urgency of the ticket.",
    "ASSIGNED_TO": "Person or team that works on the ticket.",
    "FIRST_RESPONSE_DATE": "When the customer first got an answer.",
    "RESOLVED_DATE": "When the problem was solved.",
    "CLOSED_DATE": "When the ticket was closed.",
    "DIRECTION": "Whether the customer or the company made contact.",
    "INTERACTION_TYPE": "Kind of contact.",
    "CONTENT_SUMMARY": "What was said, in short.",
    "SENTIMENT": "Mood of the customer during the contact.",
    "DURATION_SECONDS": "Length of the contact in seconds.",
    "INTERACTION_DATE": "When the contact took place.",
    "SURVEY_TYPE": "Occasion of the survey.",
    "NPS_SCORE": "How likely the customer is to recommend us, 0 to 10.",
    "CSAT_SCORE": "How satisfied the customer is, 1 to 5.",
    "NPS_CATEGORY": "Promoter, passive or detractor.",
    "FEEDBACK_TEXT": "Comment that the customer left.",
    "FEEDBACK_CATEGORY": "Topic of the comment.",
    "RESPONSE_DATE": "When the customer answered the survey.",
    "SURVEY_SENT_DATE": "When the survey was sent.",
    # record keeping of the source systems
    "CREATED_BY": "User or program that created the record.",
    "CREATED_DATE": "When the source system created the record.",
    "LAST_UPDATE_DATE": "When a user last changed the record.",
    "LAST_MODIFIED_DATE": "When the source system last wrote the record.",
    "_FIVETRAN_SYNCED": "When this version landed in Bronze.",
    "_FIVETRAN_DELETED": "Whether the source had deleted the record.",
}


def described(columns: Iterable[str]) -> dict[str, str]:
    """Descriptions of those columns that have one."""
    return {c: COLUMN_DESCRIPTIONS[c] for c in columns if c in COLUMN_DESCRIPTIONS}
