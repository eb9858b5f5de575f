"""Models on the booking data: rating from review text, guest segments,
nightly demand, payment anomalies, cancellations and returning guests.

Everything here is Spark ML or DataFrame work, so training and scoring are
distributed like the rest of the jobs.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, RegexTokenizer, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staybook.functions.columns import epoch_seconds, ntz_literal
from staybook.operators.intervals import occupied_dates
from staybook.plans.guests import fold_labels
from staybook.sources.tables import materialise

# Tokens: runs of anything but white space and punctuation, so words in any
# script and emoji are kept.
TOKEN_GAPS = r"[\s\p{Punct}]+"


# --- rating from review text -------------------------------------------------

def rating_pipeline(features: int = 1 << 18) -> Pipeline:
    """Hashed word counts into a multinomial naive Bayes over the five
    ratings. Training is one aggregation pass over the reviews, so it scales
    like a group-by; word pairs and logistic regression were tried and were
    slower without being more accurate on held-out reviews."""
    tok = RegexTokenizer(inputCol="comments", outputCol="_words", pattern=TOKEN_GAPS,
                         toLowercase=True, minTokenLength=1)
    tf = HashingTF(inputCol="_words", outputCol="features", numFeatures=features)
    nb = NaiveBayes(labelCol="label", featuresCol="features", smoothing=1.0,
                    modelType="multinomial")
    return Pipeline(stages=[tok, tf, nb])


def review_rating_model(db: Mapping[str, DataFrame], holdout_every: int = 5) -> DataFrame:
    """Trains on reviews whose id is not a multiple of `holdout_every` and
    rating is 1..5, then predicts a rating 1..5 for every held-out review."""
    reviews = db["reviews"].select("review_id", "rating",
                                   F.coalesce("comments", F.lit("")).alias("comments"))
    held = F.col("review_id") % holdout_every == 0
    train = reviews.where(~held & F.col("rating").between(1, 5)) \
        .withColumn("label", (F.col("rating") - 1).cast("double"))
    model = rating_pipeline().fit(train)
    scored = model.transform(reviews.where(held))
    return scored.select("review_id", (F.col("prediction").cast("int") + 1).alias("predicted_rating"))


# --- guest segments ------------------------------------------------------------

SEGMENT_FEATURES = ["bookings", "spend", "avg_lead_days", "avg_nights"]


def guest_features(db: Mapping[str, DataFrame]) -> DataFrame:
    """Per booking guest: bookings, total paid on their reservations, mean
    lead time in days and mean nights per stay."""
    paid = db["payments"].groupBy("reservation_id").agg(F.sum("amount").alias("_paid"))
    lead = (epoch_seconds("checkin_date") - epoch_seconds("reservation_date")) / 86400
    res = db["reservations"].select("reservation_id", "customer_id", "number_of_stay",
                                    lead.alias("_lead"))
    per_guest = res.join(paid, "reservation_id", "left").groupBy("customer_id").agg(
        F.count("*").cast("double").alias("bookings"),
        F.coalesce(F.sum("_paid"), F.lit(0)).cast("double").alias("spend"),
        F.avg("_lead").cast("double").alias("avg_lead_days"),
        F.avg("number_of_stay").cast("double").alias("avg_nights"))
    return per_guest.join(db["customers"].select("customer_id"), "customer_id", "left_semi")


def guest_segments(db: Mapping[str, DataFrame], k: int = 5, seed: int = 11) -> DataFrame:
    """K-means segments over log-scaled, standardised guest features.

    Columns: customer_id, segment, the four features and the segment's
    size."""
    feats = guest_features(db)
    logged = feats.select("customer_id", *SEGMENT_FEATURES,
                          *[F.log1p(F.greatest(F.col(c), F.lit(0.0))).alias(f"_l_{c}")
                            for c in SEGMENT_FEATURES])
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=[f"_l_{c}" for c in SEGMENT_FEATURES], outputCol="_raw",
                        handleInvalid="keep"),
        StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
        KMeans(k=k, seed=seed, featuresCol="features", predictionCol="segment", maxIter=20),
    ])
    clean = materialise(logged.na.fill(0.0), "guest-features")
    out = pipe.fit(clean).transform(clean).select("customer_id", "segment", *SEGMENT_FEATURES)
    sizes = out.groupBy("segment").agg(F.count("*").alias("segment_size"))
    return out.join(sizes, "segment").select("customer_id", F.col("segment").cast("int"),
                                             *SEGMENT_FEATURES, "segment_size")


# --- nightly demand forecast ---------------------------------------------------------

def booking_demand_forecast(db: Mapping[str, DataFrame], horizon_days: int = 28,
                            history_weeks: int = 8) -> DataFrame:
    """Rooms occupied per night and hotel location for the `horizon_days`
    nights after the last booking date.

    The forecast for a night is the mean occupancy of the same weekday over
    the last `history_weeks` weeks before the cut-off; `booked_rooms` is what
    is already on the books for that night, and `forecast_rooms` is never
    below it."""
    res = db["reservations"].select("room_id", "reservation_location", "reservation_date",
                                    "checkin_date", "checkout_date")
    cutoff = res.agg(F.to_date(F.max("reservation_date"))).first()[0]
    nights = occupied_dates(res).select("stay_date", "reservation_location", "room_id")
    labelled = fold_labels(nights, "reservation_location", "location")
    per_night = labelled.select("stay_date", "location", "room_id").distinct() \
        .groupBy("stay_date", "location").agg(F.count("*").alias("rooms"))
    if cutoff is None:
        return per_night.select(
            "location", "stay_date", F.lit(0).cast("bigint").alias("booked_rooms"),
            F.lit(0.0).alias("forecast_rooms")).limit(0)
    cut = F.lit(cutoff)
    history = per_night.where((F.col("stay_date") <= cut) &
                              (F.col("stay_date") > F.date_sub(cut, 7 * history_weeks)))
    profile = history.groupBy("location", F.dayofweek("stay_date").alias("_dow")).agg(
        (F.sum("rooms") / F.lit(history_weeks)).alias("_mean"))
    grid = per_night.select("location").distinct().select(
        "location", F.explode(F.sequence(F.date_add(cut, 1), F.date_add(cut, horizon_days)))
        .alias("stay_date"))
    booked = per_night.where(F.col("stay_date") > cut).select(
        "stay_date", "location", F.col("rooms").alias("booked_rooms"))
    return grid.withColumn("_dow", F.dayofweek("stay_date")) \
        .join(profile, ["location", "_dow"], "left") \
        .join(booked, ["stay_date", "location"], "left") \
        .select("location", "stay_date",
                F.coalesce("booked_rooms", F.lit(0)).cast("bigint").alias("booked_rooms"),
                F.greatest(F.coalesce("_mean", F.lit(0.0)),
                           F.coalesce("booked_rooms", F.lit(0)).cast("double"))
                .cast("double").alias("forecast_rooms"))


# --- payment anomaly scores -------------------------------------------------------------

def payment_anomaly_scores(db: Mapping[str, DataFrame]) -> DataFrame:
    """A score per stored payment from robust z-scores and flags.

    * `amount_z`: distance of the amount per night from the median of its
      hotel location, in median absolute deviations (approximate quantiles);
    * `payer_is_not_booker`: someone other than the booker paid;
    * `rare_method`: the payer used this payment type in under 10% of their
      payments, with at least 5 payments;
    * `repeat_payment`: another stored payment exists for the reservation.

    `score` = |amount_z| + 2 per flag; higher is more unusual."""
    res = db["reservations"].select("reservation_id", F.col("customer_id").alias("_booker"),
                                    "reservation_location", "number_of_stay")
    pays = db["payments"].select("payment_id", "customer_id", "reservation_id", "paymenttype_id",
                                 "amount")
    rows = pays.join(res, "reservation_id", "left") \
        .withColumn("_per_night", (F.col("amount") / F.greatest(F.col("number_of_stay"), F.lit(1)))
                    .cast("double"))
    labelled = fold_labels(rows, "reservation_location", "_loc")
    med = labelled.groupBy("_loc").agg(F.percentile_approx("_per_night", 0.5, 10_000).alias("_med"))
    dev = labelled.join(med, "_loc", "left").withColumn(
        "_dev", F.abs(F.col("_per_night") - F.col("_med")))
    mad = dev.groupBy("_loc").agg(F.percentile_approx("_dev", 0.5, 10_000).alias("_mad"))
    per_method = pays.groupBy("customer_id", "paymenttype_id").agg(F.count("*").alias("_m"))
    per_payer = pays.groupBy("customer_id").agg(F.count("*").alias("_p"))
    per_res = pays.groupBy("reservation_id").agg(F.count("*").alias("_r"))
    scored = dev.join(mad, "_loc", "left") \
        .join(per_method, ["customer_id", "paymenttype_id"], "left") \
        .join(per_payer, "customer_id", "left").join(per_res, "reservation_id", "left")
    z = F.when(F.col("_mad") > 0, (F.col("_per_night") - F.col("_med")) / (1.4826 * F.col("_mad"))) \
        .otherwise(F.lit(0.0))
    not_booker = F.coalesce(F.col("customer_id") != F.col("_booker"), F.lit(False))
    rare = (F.col("_p") >= 5) & (F.col("_m") / F.col("_p") < 0.1)
    repeat = F.col("_r") > 1
    flags = [not_booker, rare, repeat]
    score = F.abs(F.coalesce(z, F.lit(0.0))) + sum(F.when(f, 2.0).otherwise(0.0) for f in flags)
    return scored.select("payment_id", "customer_id", "reservation_id",
                         F.coalesce(z, F.lit(0.0)).alias("amount_z"),
                         not_booker.alias("payer_is_not_booker"), rare.alias("rare_method"),
                         repeat.alias("repeat_payment"), score.cast("double").alias("score"))


# --- chances: cancelled bookings and returning guests ---------------------------------------

def _chance(train: DataFrame, rows: DataFrame, features: list[str]) -> tuple[DataFrame, Column]:
    """`rows` scored by a logistic regression of `label` on `features`, and the
    column with the chance that the label is 1."""
    pipe = Pipeline(stages=[VectorAssembler(inputCols=features, outputCol="features"),
                            LogisticRegression(maxIter=25, regParam=1e-4)])
    staged = materialise(train.select("label", *features), "chance-training")
    return pipe.fit(staged).transform(rows), F.get(vector_to_array("probability"), F.lit(1))


def cancellation_risk_model(db: Mapping[str, DataFrame], holdout_every: int = 5) -> DataFrame:
    """`reservation_id, risk`: the chance that a booking is withdrawn before its
    check-in, for bookings whose id is a multiple of `holdout_every`. It is learnt
    from all others by how far ahead they were booked and for how many nights."""
    days = F.greatest((epoch_seconds("checkin_date") - epoch_seconds("reservation_date")) / 86400, F.lit(0.0))
    bookings = db["reservations"].select(
        "reservation_id", "checkin_date", days.alias("lead_days"), F.log1p(days).alias("lead_log"),
        F.col("number_of_stay").cast("double").alias("nights")).na.fill(0.0)
    held = F.col("reservation_id") % holdout_every == 0
    withdrawn = F.coalesce(F.col("cancelled_at") < F.col("checkin_date"), F.lit(False))
    train = bookings.where(~held).join(db["cancellations"], "reservation_id", "left") \
        .withColumn("label", withdrawn.cast("double"))
    scored, risk = _chance(train, bookings.where(held), ["lead_days", "lead_log", "nights"])
    return scored.select("reservation_id", risk.alias("risk"))


def _habits(reservations: DataFrame, at: Column) -> DataFrame:
    """How often and how lately each guest had booked before `at`."""
    days = (epoch_seconds(at) - epoch_seconds("reservation_date")) / 86400
    return reservations.where(F.col("reservation_date") < at).groupBy("customer_id").agg(
        F.log1p(F.count("*")).alias("bookings"), F.log1p(F.count_if(days <= 365)).alias("lately"),
        F.log1p(F.min(days)).alias("idle"))


def guest_return_model(db: Mapping[str, DataFrame], at: datetime = datetime(2024, 11, 1)) -> DataFrame:
    """`customer_id, return_chance`: the chance at the time `at` that a guest who has
    booked before books again within a year. It is learnt from the year before
    `at`, by the habits that guests had at its start; later bookings play no part."""
    past = db["reservations"].select("customer_id", "reservation_date").where(F.col("reservation_date") < ntz_literal(at))
    start = ntz_literal(at.replace(year=at.year - 1))
    returned = past.where(F.col("reservation_date") >= start).select("customer_id").distinct().withColumn("label", F.lit(1.0))
    train = _habits(past, start).join(returned, "customer_id", "left").na.fill(0.0, ["label"])
    scored, chance = _chance(train, _habits(past, ntz_literal(at)), ["bookings", "lately", "idle"])
    return scored.select("customer_id", chance.alias("return_chance"))
